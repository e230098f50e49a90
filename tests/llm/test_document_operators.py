"""The document operators on small invented texts, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from grainline.llm import (
    exact_dedup, host_quality, licenses, line_dedup, mixing, packing, secret_scan, simhash, surrogates, toxicity,
)

WORDS = [f"{a}{b}" for a in "ka lo mi ren sto ver plu".split() for b in "ta ne rik sol dum".split()]


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


# Null, empty and blank texts, a repeated row, a null id, and a very long text.
ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, prose(5)), (5, prose(5)), (None, prose(6), None), (7, prose(7, 60_000))]


def by_id(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def brute_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, documents):
    base = prose(1, 300).split(" ")
    rows = [(i, prose(i)) for i in range(10, 40)] + ODD[:4]
    for i in range(60):  # edited copies, some of them linked only through others
        words = base[:]
        for k in range(i % 9):
            words[(i * 37 + k * 11) % 300] = f"x{i}{k}"
        rows.append((100 + i, " ".join(words)))
    prints = {i: brute_fingerprint(text, 4) for i, text in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash.near_duplicate_groups(spark, documents(rows), 4, 4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    kept = simhash.keep_one_of_each(spark, documents(rows), 4, 4)
    assert {r.doc_id for r in kept.collect()} == set(component.values()) and kept.columns == documents(rows).columns


def test_links_in_large_buckets_are_dealt_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    prints = [(1 << i) | (1 << j) for i in range(12) for j in range(i)] + [(1 << 60) - 1]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4).collect()
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            assert (a ^ b).bit_count() <= 4
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) == 2


def test_mix_meets_targets_and_repeats_itself(spark, documents):
    rows = [(i, prose(i, 5 + i % 50), [None, "a", "b", "c", "d"][i % 5]) for i in range(1500)] + [(9999, None, "empty")]
    plan = mixing.mixing_plan(spark, documents(rows)).join(documents(rows).select("doc_id", "source"), "doc_id").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert r.copies <= 2
    total = sum(sizes.values())
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 60 for s in sizes)
    mixed = mixing.mix_sources(spark, documents(rows))
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_packing_is_an_exact_round_trip(spark, documents):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: None, 2: "", 3: "Don't STOP! Straße, naïve İstanbul <|endoftext|>x\ty 3.14", 4: prose(4, 9000), **{i: prose(i, i) for i in range(5, 90)}}
    pieces = packing.pack_documents(documents(list(texts.items())), file, max_tokens=512, max_segments=5).collect()
    tokenizer = Tokenizer.from_file(file)
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        length = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert len(own) <= 5 and length <= 512 and length & (length - 1) == 0


def test_packing_limits_loss_tokens(spark):
    rows = [(i, prose(i, 30), prose(-i, 30)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, question string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, file, max_tokens=512, max_loss_tokens=200, prompt="question").collect()
    loss = Counter()
    for p in pieces:
        loss[p.sequence_id] += p.loss_tokens
    assert max(loss.values()) <= 200 and 0 < sum(loss.values()) < sum(p.length for p in pieces)


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_repeated_lines_match_brute_force(spark, documents):
    rng = random.Random(3)
    lines = [prose(i, 4 + i % 9).split(" ") for i in range(40)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(5):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.choice([0, 1])] = rng.choice([[], ["new"], [f"w{i}"]])
            text.append("  ".join(line))
        rows.append((i, "\n".join(text)))
    expected, seen = {}, []
    for i, text in rows:
        for k, line in enumerate(text.split("\n")):
            if words := line.split():
                if any(words == s or min(len(words), len(s)) >= 5 and one_word_apart(words, s) for s in seen):
                    expected.setdefault(i, set()).add(k)
                seen.append(words)
    got = line_dedup.repeated_lines(spark, documents(rows)).collect()
    assert {r.doc_id: set(r.repeated) for r in got} == expected
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark, documents(rows)).collect()}
    assert all(cleaned[i] == "\n".join(x for k, x in enumerate(t.split("\n")) if k not in expected.get(i, ())) for i, t in rows)


def test_short_lines_repeat_exactly(spark, documents):
    rows = [(1, "All rights reserved.\n\n版权所有不得转载"), (2, "All  rights reserved.\n\nAll rights waived.\n版权所有不得转载\n "), (3, "}\n}")]
    got = line_dedup.repeated_lines(spark, documents(rows)).collect()
    assert {r.doc_id: set(r.repeated) for r in got} == {2: {0, 3}, 3: {1}}


def test_exact_duplicates(spark, documents):
    rows = [(3, "a  b\n"), (1, "a b "), (2, "a\tb\r"), (4, None), (5, ""), (6, " a b"), (7, "x"), (7, "x"), (None, "x")]
    got = by_id(exact_dedup.duplicate_groups(spark, documents(rows)).drop("text_sha256"))
    expected = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (4, 4, 2, True), (5, 4, 2, False), (6, 6, 1, True)]
    assert got == sorted([*expected, (7, 7, 3, True), (7, 7, 3, False), (None, 7, 3, False)], key=repr)


def test_host_verdicts(spark, documents):
    loop = "one two three four five six seven " * 4
    good = [(i, prose(i), "good") for i in range(50)]
    bad = [(100 + i, loop, "bad") for i in range(49)] + [(149, prose(149), "bad")]
    small = [(200, loop, "small"), (201, prose(201), "small"), (202, None, None)]
    got = {r.doc_id: r for r in host_quality.judge_by_host(spark, documents(good + bad + small)).collect()}
    assert all(got[i].kept for i in range(50)) and got[201].kept
    assert not got[149].base_failed and not got[149].kept  # its host fails as a whole
    assert got[100].n_repeat_words == 28 and got[202].base_failed and got[202].n_lines == 0


def test_toxicity_on_held_out_labels(spark, documents):
    # The "insults" are made up for the test.
    rows = [(i, prose(i) + (" grumblix snorfle grumblix" if i % 5 == 0 else "") + " end") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(None, 1), (10**6, None)], "doc_id long, toxic int")
    held = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    model = toxicity.fit(documents(rows), labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    judged = documents(rows + [(9001, None), (9002, "")]).select("doc_id", model.column("text").alias("m")).collect()
    assert all((r.m.score >= 0.3) == (r.doc_id % 5 == 0) for r in judged if r.doc_id < 600 and held(r.doc_id))
    assert all(0 <= r.m.score < 0.3 for r in judged if r.doc_id > 9000)
    passages = next(r for r in judged if r.doc_id == 5).m.passages
    assert any(p["first"] <= 60 and p["first"] + p["words"] >= 63 for p in passages)


def test_maximal_segments_match_their_definition():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([0, 0, 0, 3, 5]) for _ in range(12)]
        full = [s or -2 for s in scores]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s], 2)
        best = max((sum(full[a:b]) for a in range(12) for b in range(a + 1, 13)), default=0)
        assert max((s for *_, s in found), default=-2) == max(best, -2)
        assert all(s == sum(full[a:b]) for a, b, s in found)


def test_license_notices(spark, documents):
    templates = licenses.standard_templates(spark)
    rows = [(1, prose(1) + "\nReleased under the MIT License.\n" + prose(2)), (2, prose(3) + ". Licensed under CC BY-NC 4.0. " + prose(4)),
            (3, "/*\n\n" + re.sub(r"\s+", " ", licenses.NOTICES["ISC"]).replace("purpose", "\npurpose") + "\n\n*/"), *[(r[0] and r[0] + 10, r[1]) for r in ODD]]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(rows), templates).collect()}
    assert got == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (3, "ISC")}


def test_full_license_texts_across_paragraphs(spark, documents):
    rows = []
    for i, license in enumerate(["BSD-2-Clause", "BSD-3-Clause", "MIT"]):
        text = re.sub(r"\s+", " ", licenses.FULL_TEXTS[license])
        parts = re.split(r"(?=Redistributions|Neither|THIS SOFTWARE|THE SOFTWARE IS|The above)", text)
        rows.append((i, f"Copyright (c) 2020 {prose(i, 5)}\n\n" + "\n\n".join(parts) + f"\n\n{prose(-i)}"))
        rows.append((i + 10, "/*\n * " + "\n *\n * ".join(parts) + "\n */\n" + prose(i)))
    got = {(r.doc_id % 10, r.doc_id, r.license) for r in licenses.find_licenses(documents(rows), licenses.standard_templates(spark)).collect()}
    assert got == {(i, i + k, license) for i, license in enumerate(["BSD-2-Clause", "BSD-3-Clause", "MIT"]) for k in (0, 10)}


def test_words_around_a_notice_do_not_hide_it(spark, documents):
    rows = [(1, "This project is licensed under the MIT License."), (2, "It is licensed under the MIT License - see the LICENSE file for details"),
            (3, "All of our code is, as ever, licensed under CC BY-NC 4.0 and nothing else"), (4, "It runs with tools whose GNU General Public License, version 3 is long")]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(rows), licenses.standard_templates(spark)).collect()}
    assert got == {(1, "MIT"), (2, "MIT"), (3, "CC-BY-NC-4.0")}


def test_surrogates_keep_people_apart_and_together(spark, documents):
    # All personal data here is made up for the test.
    rows = [(i, f"Write to Maria Lop{'abcdefghij'[i % 10]}z, u{i % 100}@mail.example.com or +1 (555) 010-{i % 100:04d}.") for i in range(300)]
    rows += [(1000, "Call 555-010-0007 or Иван Петров"), (1001, None), (1002, "clean 12 text")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark, documents(rows), "key").collect()}
    assert len(got) == len(rows) and got[1001].text is None and got[1002].text == "clean 12 text"
    forms = {}
    for i in range(300):
        name, mail, phone = re.fullmatch(r"Write to (\S+ \S+), (\S+@\S+) or (\+1 \(\d{3}\) \d{3}-\d{4})\.", got[i].text).groups()
        assert name.split(" ")[0] in surrogates.GIVEN_NAMES["latin", "female"]
        for kind, new, old in (("name", name, i % 10), ("mail", mail, i % 100), ("phone", phone, i % 100)):
            assert forms.setdefault((kind, new), old) == old  # no two share a surrogate
    assert len(forms) == 210  # and nobody has two
    assert re.sub(r"\D", "", got[1000].text) == re.sub(r"\D", "", got[7].text.split("or ")[1])[1:]
    assert got[1000].text.split("or ")[1].split(" ")[0] in surrogates.GIVEN_NAMES["cyrillic", "male"]


def test_secret_scan_on_held_out_findings(spark):
    # Credentials and look-alikes are made up for the test.
    rng = random.Random(5)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = []
    for i in range(400):
        made = f'token = "{key(40)}"' if i % 2 else rng.choice([f"commit {key(40)}", "see src/main/v2/loader1.py", f"sha256: {key(64)}"])
        rows.append((i, f"{prose(i, 4)} {made} {prose(-i, 4)}", i % 2))
    findings = spark.createDataFrame(rows, "doc_id long, text string, label int")
    judged = secret_scan.scan(findings.where("doc_id >= 300"), findings.where("doc_id < 300")).collect()
    assert len(judged) == 100 and sum(r.secret == bool(r.doc_id % 2) for r in judged) >= 97


def test_every_secret_of_a_word_is_a_candidate(spark, documents):
    # Credentials are made up for the test.
    rows = [(1, '{"access_token":"ghp_16C7e42F292c69","id":"AKIA5EXAMPLE7","note":"x"}'), (2, "a=1;b=0123456789abcdef;c=fedcba9876543210"), (3, "a1" * 90_000)]
    got = {(r.doc_id, r.candidate) for r in secret_scan.candidates(documents(rows)).collect()}
    assert {(1, "ghp_16C7e42F292c69"), (1, "AKIA5EXAMPLE7"), (2, "b=0123456789abcdef"), (2, "c=fedcba9876543210"), (3, "a1" * 90_000)} == got


def test_what_follows_a_secret_word_is_a_candidate(spark, documents):
    # Credentials are made up for the test.
    texts = {
        "password: Tr0ub4dor3 ok": "Tr0ub4dor3", "db_password=p@ss!w#rd$": "p@ss!w#rd$", 'the "secret" : "correcthorse", ok': "correcthorse",
        "PASSWD = 'a!b' x": "a!b", "login with token hunter": "hunter", "aws_secret_access_key=wJalrXUtnFEMI7": "wJalrXUtnFEMI7",
    }
    got = {r.doc_id: r.candidate for r in secret_scan.candidates(documents(list(enumerate(texts)))).where("candidate <> 'with'").collect()}
    assert got == dict(enumerate(texts.values()))


def test_numbers_of_every_form_are_replaced(spark, documents):
    # The numbers and addresses are made up for the test.
    private = ["01 23 45 67 89", "+33 6 12 34 56 78", "+34 612 34 56 78", "5551234567", "2001:470:1f0b::5", "(555) 010-0007", "123-45-6789"]
    plain = ["2024-01-15 10:30", "15.01.2024", "1999-2003", "12:30:45", "std::cout", "page 12 of 345"]
    rows = [(i, f"at {x}, then") for i, x in enumerate(private + plain)] + [(50, "06 12 34 56 78"), (51, "2001:0470:1f0b:0:0:0:0:5")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark, documents(rows), "key").collect()}
    assert [list(got[i].replaced) for i in range(len(private))] == [["phone"]] * 4 + [["ipv6"], ["phone"], ["ssn"]]
    assert all(x not in got[i].text for i, x in enumerate(private))
    assert all(got[i].text == f"at {x}, then" for i, x in enumerate(private + plain) if x in plain)
    assert got[50].text[1:] == got[1].text[7:-6] and got[51].text == got[4].text[3:-6]


def test_people_are_found_by_surname_title_and_later_mentions(spark, documents):
    # The people are made up for the test.
    texts = ["William Turner left.", "Ask Fatima Haddad.", "Dear Mr Smith, hello", "So Zbyszko Schneider said", "Mr Keller met John Keller. Keller's car; John drove. The Smith"]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark, documents(list(enumerate(texts))), "key").collect()}
    assert not re.search("William|Turner|Fatima|Haddad|Smith|Zbyszko|Schneider", " ".join(got[i] for i in range(4)))
    surname, given, again, surname_again, given_again = re.fullmatch(r"Mr (\S+) met (\S+) (\S+)\. (\S+)'s car; (\S+) drove\. The Smith", got[4]).groups()
    assert surname == again == surname_again != "Keller" and given == given_again != "John"


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, documents, rows):
    docs, n = documents(rows), len(rows)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert simhash.near_duplicate_groups(spark, docs, 4, 4).count() == n
    assert mixing.mixing_plan(spark, docs).count() == n
    assert surrogates.replace_personal_data(spark, docs, "k").count() == n
    assert line_dedup.drop_repeated_lines(spark, docs).count() == n
    assert exact_dedup.duplicate_groups(spark, docs).count() == n
    assert host_quality.judge_by_host(spark, docs).count() == n
    assert docs.select(toxicity.fit(docs, labels).column("text").alias("m")).where("m.score < 0.3").count() == n
    assert packing.pack_documents(docs, file).where("start = 0").count() == n
    assert licenses.find_licenses(docs, licenses.standard_templates(spark)).count() == 0
    assert secret_scan.candidates(docs).count() == 0
