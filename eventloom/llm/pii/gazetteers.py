"""Lowercase word lists (gazetteers) used by the PII labelers."""


def words(text: str) -> frozenset[str]:
    """Split `text` on whitespace into a set of words."""
    return frozenset(text.split())


# Common given names in English, Spanish, French, German and some other languages.
GIVEN_NAMES = words("""
    ahmed aisha alejandro alice amanda andrew anna antonio barbara camille carlos carmen charles
    christopher claire daniel david elizabeth emily emma fatima francisco françois george hans
    isabel jacques james jane javier jean jennifer jessica john jose joseph josé juan julia jürgen
    karen klaus laura linda lucía luis manuel margaret maria marie mark mary maría matthew michael
    miguel mohammed monika nicolas olivia patricia paul peter pierre priya richard robert sabine
    sarah sophie stefan susan thomas wei william wolfgang
""")

# Common family names in the same languages.
FAMILY_NAMES = words("""
    anderson becker bernard brown chen clark davis dubois durand fernandez fernández fischer garcia
    garcía gonzalez gonzález harris hernandez hoffmann jackson johnson jones khan kim kumar lee
    lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller
    nguyen patel perez petit pérez robinson rodriguez rodríguez sanchez schmidt schneider singh
    smith sánchez taylor thompson wagner walker wang weber williams wilson zhang
""")

# Street name suffixes.
STREET_TYPES = words("""
    ave avenue blvd boulevard court drive lane place rd road square st street terrace way
""")

# Access key prefixes of widely used services.
KEY_PREFIXES = tuple("aiza akia asia gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split())

# Codes of countries that use IBANs.
IBAN_COUNTRY_CODES = words(
    "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt ro se tr"
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = words("com de edu es eu fr gov info io net org uk")

# Stop words, words common in place and organization names, and placeholder values.
NON_PII_WORDS = words("""
    an and are as at be by das de del der des die ein el en est et for from in is it la las le les
    los mit of on que that the this to un und une was with zu
    bank city college commons company corporation county foundation general group inc institute
    license ltd national new north public river south states united university
    changeme dummy example false none null placeholder redacted sample true xxxxxxxx your
""")

# Context words indicating that the following number or code is a non-personal identifier.
NON_PII_CUES = words("""
    build checksum commit digest doi hash invoice isbn md5 model order release revision serial sha
    sha1 sha256 sku ticket tracking version
""")
