"""The declared encounter schema and the clinical code lists the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# Drug columns of the encounter record, in schema order (between a1c_result and change).
DRUG_COLUMNS: tuple[str, ...] = (
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
    "examide", "citoglipton", "insulin", "glyburide_metformin", "glipizide_metformin",
    "glimepiride_pioglitazone", "metformin_rosiglitazone", "metformin_pioglitazone",
)

# The 50 encounter columns in schema order, with their declared types.
_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("encounter_id", T.LongType()),
    ("patient_nbr", T.LongType()),
    ("race", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.StringType()),
    ("weight", T.StringType()),
    ("admission_type_id", T.IntegerType()),
    ("discharge_disposition_id", T.IntegerType()),
    ("admission_source_id", T.IntegerType()),
    ("time_in_hospital", T.IntegerType()),
    ("payer_code", T.StringType()),
    ("medical_specialty", T.StringType()),
    ("num_lab_procedures", T.IntegerType()),
    ("num_procedures", T.IntegerType()),
    ("num_medications", T.IntegerType()),
    ("number_outpatient", T.IntegerType()),
    ("number_emergency", T.IntegerType()),
    ("number_inpatient", T.IntegerType()),
    ("diag_1", T.StringType()),
    ("diag_2", T.StringType()),
    ("diag_3", T.StringType()),
    ("number_diagnoses", T.IntegerType()),
    ("max_glu_serum", T.StringType()),
    ("a1c_result", T.StringType()),
    *((drug, T.StringType()) for drug in DRUG_COLUMNS),
    ("change", T.StringType()),
    ("diabetes_med", T.StringType()),
    ("readmitted", T.StringType()),
)

ENCOUNTER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _FIELDS])
ENCOUNTER_COLUMNS: tuple[str, ...] = tuple(n for n, _ in _FIELDS)
INTEGER_COLUMNS: tuple[str, ...] = tuple(
    n for n, t in _FIELDS if isinstance(t, T.IntegerType)
)
BIGINT_COLUMNS: tuple[str, ...] = tuple(n for n, t in _FIELDS if isinstance(t, T.LongType))
STRING_COLUMNS: tuple[str, ...] = tuple(n for n, t in _FIELDS if isinstance(t, T.StringType))

# Header line of a CSV export: the 50 column names joined by commas.
CSV_HEADER = ",".join(ENCOUNTER_COLUMNS)

# Marker for an unknown value, and the columns where it means NULL.
UNKNOWN = "?"
UNKNOWN_MARKED_COLUMNS: tuple[str, ...] = ("race", "gender", "diag_1", "diag_2", "diag_3")

# Cleaning defaults: the fill for a missing race and the recoding of invalid gender.
RACE_FILL = "Caucasian"
INVALID_GENDER = "Unknown/Invalid"
GENDER_RECODE = {INVALID_GENDER: "Other"}

# Admission type code -> label. Label 6 is the four-letter string 'NULL'.
ADMISSION_TYPE_LABELS: dict[int, str] = {
    1: "Emergency",
    2: "Urgent",
    3: "Elective",
    4: "Newborn",
    5: "Not Available",
    6: "NULL",
    7: "Trauma Center",
    8: "Unknown",
}

# readmitted values that mean any readmission, and the one that means within 30 days.
READMITTED_VALUES: tuple[str, ...] = ("<30", ">30")
EARLY_READMISSION = "<30"

# Visit count columns summed into total_visits.
VISIT_COLUMNS: tuple[str, ...] = ("number_outpatient", "number_emergency", "number_inpatient")

# Age groups by the lower bound of the ten-year band: (label, lowest bound), ascending.
AGE_GROUPS: tuple[tuple[str, int], ...] = (("Young", 0), ("Adult", 30), ("Senior", 60))

# ICD-9 groups of the numeric part of a diagnosis code: label -> inclusive ranges.
# A code whose leading digits fall in none of them (and V or E codes) is 'Other'.
DIAGNOSIS_CATEGORIES: tuple[tuple[str, tuple[tuple[int, int], ...]], ...] = (
    ("Diabetes", ((250, 250),)),
    ("Circulatory", ((390, 459), (785, 785))),
    ("Respiratory", ((460, 519), (786, 786))),
    ("Digestive", ((520, 579), (787, 787))),
    ("Genitourinary", ((580, 629), (788, 788))),
    ("Musculoskeletal", ((710, 739),)),
    ("Injury", ((800, 999),)),
    ("Neoplasms", ((140, 239),)),
)
OTHER_CATEGORY = "Other"

# Columns the preparation step appends, in order.
DERIVED_COLUMNS: tuple[str, ...] = (
    "admission_type_desc", "total_visits", "readmission_flag", "age_group", "diag_1_category",
)
PREPARED_COLUMNS: tuple[str, ...] = ENCOUNTER_COLUMNS + DERIVED_COLUMNS

# Documented value domains used by validation; integer domains are inclusive ranges.
STRING_DOMAINS: dict[str, tuple[str, ...]] = {
    "race": ("Caucasian", "AfricanAmerican", "Hispanic", "Asian", "Other", "?"),
    "gender": ("Female", "Male", "Unknown/Invalid", "?"),
    "age": tuple(f"[{10 * i}-{10 * i + 10})" for i in range(10)),
    "max_glu_serum": ("None", "Norm", ">200", ">300"),
    "a1c_result": ("None", "Norm", ">7", ">8"),
    **{drug: ("No", "Steady", "Up", "Down") for drug in DRUG_COLUMNS},
    "change": ("Ch", "No"),
    "diabetes_med": ("Yes", "No"),
    "readmitted": ("<30", ">30", "NO"),
}
INTEGER_DOMAINS: dict[str, tuple[int, int]] = {
    "admission_type_id": (1, 8),
    "time_in_hospital": (1, 14),
}

# Categorical attributes screened against readmission by the chi-square ranking.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "race", "gender", "age", "payer_code", "max_glu_serum", "a1c_result",
    *DRUG_COLUMNS,
    "change", "diabetes_med", "admission_type_desc", "age_group", "diag_1_category",
)
