"""Name lists and alphabets by script and gender, used to detect person names and generate pseudonyms."""

GENDERS = ("female", "male")

# Common given names.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Ingrid Isabel Jane Jennifer "
        "Julia Karen Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Patricia Sabine Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andrew Antoine Carlos Charles Daniel David Diego François George Hans Henry Jacques James Javier John José "
        "Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Αθανάσιος Βασίλειος Γεώργιος Γιάννης Δημήτριος Κωνσταντίνος Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Frau Madame Mme Señora Sra Госпожа Κυρία".split(),
    "male": "Mr Herr Monsieur Señor Sr Господин Κύριος".split(),
    None: "Dr Prof".split(),
}

# A synthetic family name consists of a stem, zero or more middle syllables, and an ending.
FAMILY_STEMS = {
    "Latin": "Al Ash Bel Black Brad Clay Craw Dun Fair Green Hart Kings Lang Mar Nor Oak Red Stan Thorn Whit".split(),
    "Cyrillic": "Берез Ветр Волк Ворон Гром Дуб Журавл Клен Мороз Озер Орл Снег Сокол Холм".split(),
    "Greek": "Αλεξ Ανδρ Αντων Βασιλ Γεωργ Δημητρ Θεοδωρ Λαμπρ Μαρκ Νικολ Πετρ Σταυρ".split(),
}
FAMILY_SYLLABLES = {
    "Latin": "an ber den el en er ing ken le min or ter".split(),
    "Cyrillic": "ак ан ар ат ен ик ил ин ок ор ук ун".split(),
    "Greek": "ακ αλ αν αρ ατ ελ ιδ ικ ιν οτ ουλ ων".split(),
}
_LATIN_ENDINGS = "by field ford ham ley more ton well wood worth".split()
FAMILY_ENDINGS = {
    ("Latin", "female"): _LATIN_ENDINGS,
    ("Latin", "male"): _LATIN_ENDINGS,
    ("Cyrillic", "female"): "ова ина ская".split(),
    ("Cyrillic", "male"): "ов ин ский".split(),
    ("Greek", "female"): "οπούλου άκη ίδου".split(),
    ("Greek", "male"): "όπουλος άκης ίδης".split(),
}

# Replacement characters for each script. Unlisted scripts fall back to Latin.
ALPHABETS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz",
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Han": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
}
