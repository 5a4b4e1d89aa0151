"""Patterns, name lists and alphabets for detecting and replacing PII."""

# Common given names by script and gender, used both for detection and as surrogates.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Barbara Carmen Catherine Charlotte Claudia Elizabeth Emily Emma Fatima "
        "Jennifer Jessica Julia Laura Linda Lucy Margaret Maria Mary Monica Olivia Patricia "
        "Priya Sarah Sophie Susan Yuki"
    ),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Francisco George Henry Jacques James "
        "John Joseph Juan Klaus Luis Matthew Michael Mohammed Paul Pedro Peter Pierre Rahul "
        "Richard Robert Thomas William"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = "Dr Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
# Family name suffixes that indicate gender or origin. Surrogates preserve them.
FAMILY_NAME_SUFFIXES = "ev eva ov ova ska ski ая ев ева ий ин ина ов ова ης ος ου"
# Keywords that precede a secret, as in `password=...`.
SECRET_LABELS = "api-key api_key apikey passwd password pwd secret token"

# Characters are substituted within the same alphabet to preserve script and pronounceability.
DIGITS = "0123456789"
HEX_LETTERS = "abcdef"
ALPHABETS = (
    DIGITS,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Patterns for PII detectable by format alone, followed by the affixes that surrogates preserve.
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
PII_PATTERNS = {
    "email": r"[\p{L}\d_][\p{L}\d_.%+-]{0,127}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "access_key": r"(?:AKIA|ASIA)[A-Z\d]{16}|(?:gh[opsu]_|sk[-_]|xox[abp]-)[A-Za-z\d_-]{20,255}",
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "ip_address": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?\d{1,4}(?:[ .-]?\d{2,4}){3,4}"
    ),
}
PRESERVED_PREFIXES = {
    "access_key": r"akia|asia|[a-z]+[-_]",
    "card": r"\d",
    "phone": r"\+[17]|\+\d\d",
}
PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+",
    "family_name": rf"(?<=...)(?:{'|'.join(FAMILY_NAME_SUFFIXES.split())})",
}
# PII kinds in which spaces, dots, dashes and parentheses are only formatting.
NUMBER_KINDS = ("card", "social_security", "phone")
