"""Code values used in attendance extracts, with their mappings and encodings."""

from panelcast.schema import GENDER, GRADE

# Extracts from this year onwards use the new layout.
FIRST_NEW_LAYOUT_YEAR = 2024

PRE_KINDERGARTEN = -1
FINAL_GRADE = 12
DEFAULT_ETHNIC_CODE = "C"
# A student whose attendance rate is below this threshold is chronically absent.
LOW_ATTENDANCE_THRESHOLD = 0.9

# Maps new-layout codes to their old-layout equivalents.
NEW_TO_OLD_CODES = {
    "ethnic_code": {
        "Asian": "A",
        "Black or African American": "B",
        "Caucasian": "C",
        "American Indian/Alaskan Native": "I",
        "Native Hawaiian or Other Pacific Islander": "P",
        "Hispanic": "H",
        "Multi-Racial": "MR",
    },
    "economic_code": {"0": "N", "1": "F"},
    "special_ed_code": {"0": "N", "1": "Y"},
    "hispanic_ind": {"0": "No", "1": "Yes"},
    GENDER: {"M": "Male", "F": "Female"},
    GRADE: {"PK": "-1", "KF": "0"},
}

# Numeric encoding of each letter code in the cleaned panel.
CODE_ENCODINGS = {
    GRADE: {"OS": -2, "PK": -1, "KF": 0},
    "hispanic_ind": {"Yes": 1, "No": 0},
    "economic_code": {"F": 1, "R": 1, "N": 0},
    "special_ed_code": {"Y": 1, "N": 0},
    "eng_prof_code": {"NT": -1},
}

# Full-match regexes for the values expected in a harmonised extract.
KNOWN_CODE_PATTERNS = {
    GENDER: "Male|Female",
    "ethnic_code": "A|B|C|I|P|H|MR",
    "hispanic_ind": "Yes|No",
    "economic_code": "F|R|N",
    "special_ed_code": "Y|N",
    "eng_prof_code": "NT|[0-9]+",
    GRADE: "OS|PK|KF|-[12]|[0-9]|1[0-2]",
}
