"""Lowercase gazetteers (word lists) for the PII labelers, covering English, German, French and Spanish."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names.
GIVEN_NAMES = _word_set(
    """alejandro alice ana andrea andreas andrew anna anne antonio barbara camille carlos carmen catherine charles
    christian christopher claire claudia daniel david elena elizabeth emily emma francisco françois george hans helen
    isabel isabelle jacques james jane javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura
    linda lisa louis lucía luis manuel maria marie mary maría matthew michael michel miguel monika nathalie nicolas
    olivia pablo patricia paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan steven susan
    thomas ursula william wolfgang"""
)

# Common family names.
FAMILY_NAMES = _word_set(
    """anderson bauer becker bernard brown clark davies davis díaz dubois dupont durand evans fernández fischer garcia
    garcía gómez gonzález harris hernández hoffmann jackson johnson jones koch laurent lee lefebvre leroy lewis lópez
    martin martínez meyer miller moore moreau müller nguyen patel pérez richter robinson rodríguez ruiz sánchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson"""
)

# Words indicating that a capitalized phrase names a place, organization, document or date.
NON_PERSON_WORDS = _word_set(
    """airport association avenue bank bay center centre church city club college committee commons company corp council
    county department east edition foundation gmbh group hotel inc institute international island kingdom lake licence
    license llc ltd ministry museum national new north office park party press public republic river road san school
    society software south states station street union united university version west"""
)

# Honorifics.
TITLES = _word_set(
    "don doña dr frau herr madame miss mlle mme monsieur mr mrs ms prof señor señora sir sr sra"
)

# Lowercase particles in family names.
PARTICLES = _word_set(
    "bin da de del della den der di dos du la las los ten ter van von zu"
)

# Words that are capitalized because they start a sentence or salutation.
LEADING_STOPWORDS = _word_set(
    "a an ask bonjour call cher chère contact das dear der die el hello hi hola la le liebe lieber the"
)

# Street types and their abbreviations.
STREET_WORDS = _word_set(
    """allee ave avenida avenue blvd boulevard calle chemin court drive gasse lane paseo place platz plaza rd road rue
    square st strasse straße street way weg"""
)

# Personal email providers.
MAIL_PROVIDERS = _word_set(
    "aol gmail gmx googlemail hotmail icloud live mail orange outlook proton protonmail web yahoo"
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = _word_set(
    "at au ca ch co com de edu es eu fr gov info io it mx net nl org uk us"
)

# IBAN length by country code (not exhaustive).
IBAN_LENGTHS = {
    **{
        "at": 20,
        "be": 16,
        "ch": 21,
        "de": 22,
        "dk": 18,
        "es": 24,
        "fi": 18,
        "fr": 27,
        "gb": 22,
    },
    **{"ie": 22, "it": 27, "lu": 20, "nl": 18, "no": 15, "pl": 28, "pt": 25, "se": 24},
}

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Prefixes of JSON Web Tokens and of API keys for some well-known services.
KEY_PREFIXES = (
    "aiza",
    "akia",
    "eyj",
    "ghp_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Base64 prefixes of common private key formats: DER (long- and short-form lengths), OpenSSH and OpenPGP.
PRIVATE_KEY_PREFIXES = ("mii", "mig", "mhc", "mc4", "b3blbnnzac", "lq")

# Keywords that label a password.
PASSWORD_WORDS = _word_set(
    "contraseña kennwort pass passe passphrase passwd password passwort pwd secret"
)

# Password placeholders used in documentation, forms and code.
PLACEHOLDERS = PASSWORD_WORDS | _word_set(
    "changeme empty example false none null optional redacted required true your"
)

# Context keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": _word_set(
        "contact contacto correo courriel email kontakt mail mailto reach write"
    ),
    "ip": _word_set(
        "address adresse client connected connection host ip login logged remote server"
    ),
    "card": _word_set(
        "amex card carte charged credit debit karte kreditkarte mastercard paid tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax handy llame mobile móvil phone reach tel telefon teléfono téléphone whatsapp"
    ),
    "iban": _word_set("account bank compte cuenta iban konto transfer wire"),
    "national_id": _word_set("security social ssn taxpayer tin"),
    "secret": _word_set(
        "apikey auth bearer clave contraseña credential key passwd password passwort secret token"
    ),
    "birth_date": _word_set(
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
    ),
    "address": _word_set(
        "address adresse anschrift deliver dirección habite live lives resides ship vive wohnt"
    ),
    "name": _word_set(
        "author cher chère contact dear liebe lieber name nom nombre patient regards signed sincerely"
    ),
}

# Keywords that typically precede a non-personal identifier.
NON_PII_ID_KEYWORDS = _word_set(
    """artikel barcode bestellung build checksum commande commit digest ean factura facture hash invoice isbn md order
    pedido rechnung release revision section serial sha sku timestamp tracking uuid version"""
)

# Keywords that typically precede an event date.
EVENT_DATE_KEYWORDS = _word_set(
    "accessed deadline due expires posted published released retrieved since until updated"
)
