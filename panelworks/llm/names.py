"""Given names by script and gender, used to recognise a person's name and to pick its replacement, and titles before names."""

GIVEN_NAMES = {
    ("latin", "female"): [
        "Agnes", "Aisha", "Alexandra", "Alice", "Alicia", "Alison", "Amanda", "Amelia", "Amy", "Ana", "Andrea",
        "Angela", "Anna", "Anne", "Annette", "Antje", "Barbara", "Beatrice", "Beatriz", "Birgit", "Brigitte", "Britta",
        "Camille", "Carla", "Carmen", "Carol", "Carolina", "Caroline", "Catherine", "Cecilia", "Chantal", "Charlotte",
        "Christina", "Christine", "Claudia", "Cristina", "Cynthia", "Deborah", "Denise", "Diana", "Dolores", "Donna",
        "Dorothy", "Eleanor", "Elena", "Elisabeth", "Elizabeth", "Elsa", "Emily", "Emma", "Esther", "Eva", "Evelyn",
        "Fatima", "Florence", "Franziska", "Françoise", "Frieda", "Gabriela", "Gabriele", "Geneviève", "Gertrud",
        "Gisela", "Gloria", "Greta", "Hanna", "Hannah", "Heather", "Heidi", "Heike", "Helen", "Helena", "Helga",
        "Hélène", "Ingrid", "Inés", "Irene", "Isabel", "Isabella", "Isabelle", "Jacqueline", "Jane", "Janet", "Jeanne",
        "Jennifer", "Jessica", "Joan", "Joanna", "Johanna", "Josefina", "Judith", "Julia", "Juliette", "Karen",
        "Karin", "Katharina", "Katherine", "Kathleen", "Kathrin", "Kimberly", "Kirsten", "Laura", "Lea", "Leila",
        "Lena", "Linda", "Lisa", "Louise", "Lucia", "Lucie", "Lucy", "Luisa", "Léa", "Madeleine", "Magdalena", "Manon",
        "Manuela", "Margaret", "Margarita", "Maria", "Marianne", "Marie", "Marina", "Marion", "Marlene", "Marta",
        "Martha", "Martina", "Mary", "Mathilde", "Megan", "Melanie", "Melissa", "Mercedes", "Michelle", "Monika",
        "Monique", "Mónica", "Nadia", "Nancy", "Natalia", "Nathalie", "Nicole", "Nina", "Nora", "Odile", "Olivia",
        "Pamela", "Patricia", "Paula", "Pauline", "Petra", "Pilar", "Rachel", "Raquel", "Rebeca", "Rebecca", "Renate",
        "Rocío", "Rosa", "Ruth", "Sabine", "Samantha", "Sandra", "Sara", "Sarah", "Sharon", "Silvia", "Simone",
        "Sofia", "Sofía", "Solange", "Sophie", "Stephanie", "Susan", "Susana", "Susanne", "Sylvie", "Tanja", "Teresa",
        "Theresa", "Ursula", "Ute", "Valentina", "Valérie", "Vanessa", "Verónica", "Victoria", "Virginia", "Véronique",
        "Yolanda", "Yvonne", "Zoe"],
    ("latin", "male"): [
        "Adam", "Adrian", "Ahmed", "Alain", "Alan", "Albert", "Alberto", "Alejandro", "Alexander", "Alexandre",
        "Alfred", "Ali", "Andreas", "Andrew", "André", "Andrés", "Anthony", "Antoine", "Antonio", "Arthur", "Arturo",
        "Benjamin", "Benoît", "Bernard", "Bernd", "Brian", "Bruno", "Carlos", "Charles", "Christian", "Christoph",
        "Christopher", "Claude", "Daniel", "Daniele", "David", "Dennis", "Diego", "Dieter", "Dirk", "Dominik",
        "Donald", "Douglas", "Eduardo", "Edward", "Emilio", "Emmanuel", "Enrique", "Eric", "Erik", "Ernst", "Eugene",
        "Fabian", "Felipe", "Felix", "Fernando", "Florian", "Francisco", "Frank", "Franz", "François", "Frederic",
        "Friedrich", "Fritz", "Gabriel", "Gary", "Georg", "George", "Gerhard", "Giovanni", "Giuseppe", "Gonzalo",
        "Gregory", "Guido", "Guillaume", "Gustavo", "Gérard", "Günter", "Günther", "Hans", "Harald", "Harold",
        "Hassan", "Heinrich", "Helmut", "Henry", "Herbert", "Hermann", "Horst", "Hugo", "Héctor", "Ibrahim", "Ignacio",
        "Jacques", "James", "Jan", "Jason", "Javier", "Jean", "Jeffrey", "Jens", "Jesús", "Joachim", "Joaquín",
        "Johann", "Johannes", "John", "Jonathan", "Jorge", "Josef", "Joseph", "Joshua", "José", "Juan", "Jules",
        "Julien", "Jérôme", "Jürgen", "Karl", "Kenneth", "Kevin", "Klaus", "Kurt", "Lars", "Laurent", "Leon", "Louis",
        "Luca", "Lucas", "Ludwig", "Luis", "Lukas", "Léon", "Manfred", "Manuel", "Marc", "Marcel", "Marco", "Marcos",
        "Mario", "Martin", "Mathieu", "Matthew", "Matthias", "Maurice", "Max", "Maximilian", "Michael", "Michel",
        "Miguel", "Mohamed", "Mohammed", "Muhammad", "Mustafa", "Nicholas", "Nicolas", "Niklas", "Norbert", "Oliver",
        "Olivier", "Omar", "Otto", "Pablo", "Pascal", "Patrick", "Paul", "Pedro", "Peter", "Philip", "Philipp",
        "Philippe", "Pierre", "Rafael", "Rainer", "Ralf", "Ramón", "Raymond", "Raúl", "René", "Ricardo", "Richard",
        "Robert", "Roberto", "Roger", "Roland", "Rolf", "Ronald", "Rubén", "Rudolf", "Samuel", "Santiago", "Sebastian",
        "Sergio", "Simon", "Stefan", "Stephen", "Steven", "Sven", "Sébastien", "Thierry", "Thomas", "Théo", "Timothy",
        "Tobias", "Udo", "Ulrich", "Uwe", "Vicente", "Victor", "Vincent", "Walter", "Werner", "William", "Wolfgang",
        "Xavier", "Yusuf", "Yves", "Álvaro", "Étienne", "Óscar"],
    ("cyrillic", "female"): [
        "Александра", "Алина", "Алла", "Анастасия", "Анна", "Валентина", "Валерия", "Вера", "Вероника", "Виктория",
        "Галина", "Дарья", "Евгения", "Екатерина", "Елена", "Жанна", "Зинаида", "Зоя", "Инна", "Ирина", "Карина",
        "Кристина", "Ксения", "Лариса", "Лидия", "Людмила", "Маргарита", "Марина", "Мария", "Надежда", "Наталья",
        "Нина", "Оксана", "Ольга", "Полина", "Раиса", "Светлана", "София", "Софья", "Тамара", "Татьяна", "Ульяна",
        "Юлия", "Яна"],
    ("cyrillic", "male"): [
        "Александр", "Алексей", "Анатолий", "Андрей", "Антон", "Аркадий", "Артур", "Артём", "Богдан", "Борис", "Вадим",
        "Валентин", "Валерий", "Василий", "Виктор", "Виталий", "Владимир", "Владислав", "Вячеслав", "Геннадий",
        "Георгий", "Григорий", "Даниил", "Денис", "Дмитрий", "Евгений", "Егор", "Иван", "Игорь", "Илья", "Кирилл",
        "Константин", "Лев", "Леонид", "Максим", "Матвей", "Михаил", "Никита", "Николай", "Олег", "Павел", "Пётр",
        "Роман", "Руслан", "Семён", "Сергей", "Станислав", "Степан", "Тимофей", "Фёдор", "Эдуард", "Юрий", "Ярослав"],
    ("greek", "female"): [
        "Αγγελική", "Αικατερίνη", "Αλεξάνδρα", "Αναστασία", "Άννα", "Βασιλική", "Γεωργία", "Δέσποινα", "Δήμητρα", "Ειρήνη", "Ελένη",
        "Ευαγγελία", "Ιωάννα", "Κατερίνα", "Κωνσταντίνα", "Μαρία", "Παναγιώτα", "Παρασκευή", "Σοφία", "Χριστίνα"],
    ("greek", "male"): [
        "Αθανάσιος", "Αλέξανδρος", "Αναστάσιος", "Αντώνης", "Βασίλης", "Γεώργιος", "Γιάννης", "Γιώργος", "Δημήτρης", "Δημήτριος",
        "Ευάγγελος", "Ιωάννης", "Κώστας", "Κωνσταντίνος", "Μιχάλης", "Νίκος", "Νικόλαος", "Παναγιώτης", "Σπύρος", "Χρήστος"],
}

#: Forms of address that stand before a person's name, whatever the name is.
TITLES = (
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mademoiselle", "Mme", "Mlle",
    "Señor", "Señora", "Señorita", "Sr", "Sra", "Srta", "Don", "Doña", "Господин", "господин", "Госпожа", "госпожа", "г-н", "г-жа")
#: Salutations before a listed given name.
SALUTATIONS = (
    "Dear", "Hi", "Hello", "Liebe", "Lieber", "Hallo", "Cher", "Chère", "Bonjour", "Querido", "Querida", "Estimado", "Estimada",
    "Hola", "Дорогой", "Дорогая", "Уважаемый", "Уважаемая", "Привет", "Здравствуйте")
