"""Reference data on personal names and scripts, used to detect entities and generate fake ones."""

from typing import NamedTuple

FEMALE = "female"
MALE = "male"
SURNAME = "surname"

# Honorifics, keyed by the role of the name that follows them.
TITLES = {
    FEMALE: ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"],
    MALE: ["Mr", "Herr", "Monsieur", "Sr", "Señor"],
    SURNAME: ["Dr", "Prof", "Mx"],
}

# Words that can follow a name in title-case headings but are not part of it.
NAME_STOPWORDS = "An And At By For From In Is Of On Or The To Was With".split()


class Script(NamedTuple):
    """A script's common given names, plus the letters and suffixes used to generate fake names."""

    given: dict[str, list[str]]
    consonants: str
    vowels: str
    endings: dict[str, str]


SCRIPTS = {
    "Latin": Script(
        {
            FEMALE: (
                "alice amanda anna barbara camille carmen charlotte claire claudia elena elizabeth "
                "emily emma fatima hannah isabel jane jennifer jessica julia karen laura linda "
                "lisa lucía margaret maria maría marie mary monika nancy olivia patricia priya "
                "sabine sarah sophie susan ursula"
            ).split(),
            MALE: (
                "ahmed andrew antonio bob carlos charles christopher daniel david françois george "
                "hans jacques james javier john josé joseph juan jürgen kevin klaus louis luis "
                "manuel matthew michael miguel mohammed pablo paul peter pierre rahul richard "
                "robert stefan thomas william wolfgang"
            ).split(),
        },
        "bdfgklmnprstvz",
        "aeiou",
        {FEMALE: "na", MALE: "rio", SURNAME: "ton"},
    ),
    "Cyrillic": Script(
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
            MALE: "александр алексей андрей дмитрий иван михаил николай павел пётр сергей".split(),
        },
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMALE: "на", MALE: "слав", SURNAME: "нко"},
    ),
    "Greek": Script(
        {
            FEMALE: "αικατερίνη άννα βασιλική ελένη μαρία σοφία".split(),
            MALE: "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
        },
        "βγδκλμνπρτ",
        "αειου",
        {FEMALE: "νη", MALE: "νος", SURNAME: "γλου"},
    ),
}

# Gendered suffixes of Russian, Polish and Greek surnames. Each female form precedes its male form.
SURNAME_ENDINGS = "ова ов ева ев ина ин ская ский ska ski ου ος η ης".split()

# Code point range of each script's basic letters, lowercase where applicable.
LETTER_RANGES = {
    "Latin": ("a", "z"),
    "Greek": ("α", "ρ"),
    "Cyrillic": ("а", "я"),
    "Hebrew": ("א", "ת"),
    "Arabic": ("ا", "غ"),
    "Devanagari": ("क", "ह"),
    "Thai": ("ก", "ฮ"),
    "Hiragana": ("あ", "ん"),
    "Katakana": ("ア", "ン"),
    "Han": ("一", "乿"),
    "Hangul": ("가", "곿"),
}
