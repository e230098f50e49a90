"""Given names and surnames, by which people are found in text and from which surrogates are drawn."""

from __future__ import annotations

_LATIN_FEMALE = """
Anna Maria Emma Sophie Laura Julia Marie Claire Camille Lucia Carmen Elena Sarah Emily Alice Hannah Katharina Isabel
Grace Rose Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Donna Michelle
Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine
Christine Catherine Rachel Carolyn Janet Heather Diane Ruth Olivia Virginia Joyce Victoria Kelly Lauren Christina Joan Evelyn Judith
Megan Andrea Cheryl Jacqueline Martha Gloria Teresa Ann Sara Madison Kathryn Janice Jean Abigail Sophia Isabella Charlotte Amelia
Eleanor Lucy Chloe Zoe Molly Fiona Siobhan Niamh Agnes Helen Jane Anne Diana Sylvia Valerie Monique Nathalie Isabelle Sylvie Céline
Aurélie Élodie Amélie Juliette Manon Léa Inès Chantal Brigitte Françoise Véronique Hélène Geneviève Margaux Mathilde Pauline
Ana Sofia Sofía Lucía María Marta Paula Cristina Pilar Dolores Mercedes Rosa Raquel Beatriz Silvia Irene Nuria Rocío Inés Alejandra
Gabriela Valentina Camila Daniela Mariana Fernanda Juana Josefa Ximena Guadalupe Yolanda Francisca Catarina Joana Luciana Giulia
Francesca Chiara Federica Martina Alessandra Elisa Paola Giovanna Sabine Petra Monika Ursula Renate Ingrid Heike Birgit Gabriele
Susanne Anja Katja Silke Ute Claudia Johanna Lena Lea Mia Leonie Franziska Greta Heidi Astrid Freja Sigrid Linnea Karin Annika
Fatima Aisha Khadija Zainab Maryam Leila Layla Yasmin Amina Noor Samira Nadia Salma Hanan Rania Ayşe Fatma Emine Zeynep Elif
Priya Anjali Pooja Deepika Lakshmi Sunita Kavita Neha Meera Aditi Yuki Sakura Haruka Yoko Keiko Mei Xiu Ying Jing Soo-jin Ji-woo
Agnieszka Katarzyna Małgorzata Ewa Magdalena Zofia Olga Natalia Svetlana Tatiana Irina Oksana Ludmila Jana Ivana Zuzana Ngozi Chioma Amara
"""
_LATIN_MALE = """
John David Michael Thomas Peter Paul Lukas Jonas Pierre Louis Antoine Carlos Javier Miguel James Robert Stefan Daniel
Mark Frank Luke Bruce Craig William Richard Joseph Charles Christopher Matthew Anthony Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Jason
Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick
Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Douglas Zachary Kyle Ethan Walter Jeremy Harold Keith Roger Arthur Terry Sean
Liam Noah Oliver Oscar Leo Theodore Simon Philip Martin Alan Colin Graham Hugh Ian Neil Nigel Stuart Trevor Duncan Declan Ronan Albert
Frederick Howard Leonard Ralph Raymond Russell Stanley Vincent Jean Jacques François Michel Philippe Nicolas Julien Guillaume Mathieu
Laurent Olivier Christophe Stéphane Sébastien Frédéric Étienne Benoît Gérard Alain Bernard Marcel André René Thierry Yves Hugo Lucas
José Juan Antonio Manuel Francisco Pedro Pablo Luis Jorge Alberto Fernando Diego Sergio Rafael Raúl Álvaro Adrián Ángel Andrés Ramón
Enrique Ricardo Roberto Eduardo Alejandro Ignacio Gonzalo Rubén Emilio Santiago Mateo Sebastián João Paulo Tiago Rui Giovanni Giuseppe
Marco Luca Matteo Lorenzo Paolo Stefano Alessandro Francesco Hans Klaus Jürgen Wolfgang Dieter Uwe Heinz Günther Helmut Werner Horst
Karl Friedrich Wilhelm Johann Johannes Matthias Andreas Markus Sven Lars Erik Björn Anders Nils Henrik Magnus Jan Pieter Willem Joost
Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Tariq Karim Mustafa Mehmet Emre Murat Abdullah Samir Bilal
Raj Rahul Amit Sanjay Vijay Arjun Rohan Suresh Anil Deepak Hiroshi Takashi Kenji Haruto Wei Jian Min-jun Piotr Krzysztof Andrzej Tomasz
Paweł Marek Wojciech Jakub Ivan Dmitri Sergei Alexei Andrei Mikhail Nikolai Vladimir Boris Igor Oleg Yuri Pavel Milan Zoltán László Chukwu Kwame
"""
GIVEN_NAMES = {
    ("latin", "female"): _LATIN_FEMALE.split(),
    ("latin", "male"): _LATIN_MALE.split(),
    ("cyrillic", "female"): """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Дарья Людмила Галина Марина Ксения
        Александра Валентина Надежда Вера Любовь Софья Алина Виктория Полина Оксана Нина Лариса""".split(),
    ("cyrillic", "male"): """Иван Дмитрий Сергей Алексей Андрей Михаил Николай Павел Александр Владимир Евгений Юрий Олег Игорь Виктор Максим
        Антон Роман Артём Денис Кирилл Пётр Борис Константин Григорий Василий Анатолий Илья Никита""".split(),
    ("greek", "female"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Ιωάννα Βασιλική Γεωργία Δήμητρα Ειρήνη Αγγελική Χριστίνα Παναγιώτα".split(),
    ("greek", "male"): "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης Πέτρος Παναγιώτης Βασίλης Χρήστος Αντώνης Μιχάλης Θανάσης Σπύρος".split(),
}
# None of these is also an everyday word, so one of them marks a person after any capitalised word.
LATIN_SURNAMES = """
Keller Morgan Lambert Navarro Fischer Bennett Moreau Castillo Brandt Hughes Girard Herrera Vogel Parker Roussel Ortega
Smith Johnson Williams Jones Davis Miller Wilson Anderson Taylor Thompson Harris Robinson Lewis Walker Wright Adams Nelson Mitchell
Roberts Phillips Campbell Evans Edwards Collins Stewart Morris Rogers Murphy Peterson Richardson Watson Sanders Sullivan Henderson
Patterson Simmons Jenkins Reynolds Hamilton Griffin O'Brien O'Connor Kennedy McDonald Ferguson Armstrong Gallagher Fitzgerald Davies
García Garcia Martínez Martinez Rodríguez Rodriguez López Lopez Hernández Hernandez González Gonzalez Pérez Perez Sánchez Sanchez
Ramírez Ramirez Torres Fernández Fernandez Gómez Gomez Díaz Diaz Álvarez Alvarez Jiménez Jimenez Ruiz Moreno Muñoz Romero Gutiérrez
Dubois Durand Leroy Lefebvre Lefèvre Fournier Mercier Dupont Bonnet François Gauthier Chevalier Müller Schmidt Schneider Meyer Weber
Wagner Becker Schulz Hoffmann Schäfer Bauer Richter Klein Schröder Neumann Zimmermann Krüger Hartmann Rossi Ferrari Esposito Bianchi
Romano Colombo Ricci Silva Santos Oliveira Pereira Ferreira Almeida Jansen Visser Johansson Andersson Nilsson Hansen Olsen Larsen
Haddad Khoury Hussain Ahmad Yılmaz Demir Patel Sharma Gupta Singh Kumar Nguyen Tanaka Suzuki Yamamoto Watanabe Nakamura Chen Zhang
Huang Nowak Kowalski Wiśniewski Novak Horvat Ivanov Petrov Okafor Adeyemi Mensah
""".split()
SURNAMES = {
    ("latin", "female"): LATIN_SURNAMES,
    ("latin", "male"): LATIN_SURNAMES,
    ("cyrillic", "female"): "Соколова Морозова Волкова Лебедева Козлова Новикова Орлова Зайцева".split(),
    ("cyrillic", "male"): "Соколов Морозов Волков Лебедев Козлов Новиков Орлов Зайцев".split(),
    ("greek", "female"): "Παππά Δήμου Αλεξίου Οικονόμου Γεωργίου Νικολάου".split(),
    ("greek", "male"): "Παππάς Μακρής Αγγελής Ράπτης Βλάχος Καρράς".split(),
}
TITLES = """Mr Mrs Ms Miss Dr Prof Professor Sir Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Doña Signor Signora Dott""".split()
# Capitalised words before a surname that are no given names, and parts of surnames that are everyday words.
NO_GIVEN_NAMES = """The A An And Or But In On At Of For From By With To As If When While After Before Since Then That This These Those Both
    Is Was Are Were Did Does Has Had Will Would Can Could Said Says Dear Hi Hello Der Die Das Und Von Mit Le La Les Et El Los Las Y De Del""".split()
PARTICLES = "De Del La Le Les Los Las El Al Van Von Der Den Di Da Do Dos Bin Ibn Ben Saint St The".split()
