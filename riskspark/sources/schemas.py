"""Declared schemas for every input table.

Inputs are always read with these schemas; nothing is inferred. Codes and
identifiers stay strings so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT = _schema(
    ("person_id", S), ("sex", S), ("birth_date", D), ("death_date", D), ("data_source", S),
)

ELIGIBILITY = _schema(
    ("person_id", S), ("payer", S), ("payer_type", S),
    ("enrollment_start_date", D), ("enrollment_end_date", D),
    ("original_reason_entitlement_code", S), ("dual_status_code", S),
    ("medicare_status_code", S), ("enrollment_status", S),
    ("long_term_institutional_flag", I), ("institutional_snp_flag", I),
    ("data_source", S),
)

MEMBER_MONTH = _schema(
    ("person_id", S), ("payer", S), ("year_month", S), ("data_source", S),
)

MEDICAL_CLAIM = _schema(
    ("claim_id", S), ("claim_line_number", S), ("claim_type", S), ("person_id", S),
    ("payer", S), ("claim_start_date", D), ("claim_end_date", D), ("bill_type_code", S),
    ("hcpcs_code", S), ("rendering_npi", S), ("data_source", S),
)

CONDITIONS = _schema(
    ("condition_id", S), ("claim_id", S), ("person_id", S), ("payer", S),
    ("recorded_date", D), ("condition_type", S), ("code_system", S),
    ("normalized_code", S), ("data_source", S),
)

LAB_RESULT = _schema(
    ("lab_result_id", T.LongType()), ("person_id", S),
    ("normalized_order_type", S), ("source_order_type", S),
    ("normalized_order_code", S), ("source_order_code", S),
    ("normalized_component_type", S), ("source_component_type", S),
    ("normalized_component_code", S), ("source_component_code", S),
    ("status", S), ("result", S), ("result_datetime", T.TimestampType()),
    ("data_source", S),
)

OBSERVATION = _schema(
    ("observation_id", S), ("person_id", S), ("observation_date", D), ("result", S),
    ("normalized_code_type", S), ("source_code_type", S), ("normalized_code", S),
    ("source_code", S), ("data_source", S),
)

PHARMACY_CLAIM = _schema(
    ("claim_id", S), ("person_id", S), ("payer", S), ("dispensing_date", D),
    ("ndc_code", S), ("paid_date", D), ("data_source", S),
)

# Intake log of claims: a row each time that a claim came in.
CLAIM_RECEIPT = _schema(("claim_id", S), ("received_date", D), ("data_source", S))

# Clinical medication records, in which a drug may stand in several code columns.
MEDICATION = _schema(
    ("person_id", S), ("dispensing_date", D), ("source_code", S), ("source_code_type", S),
    ("ndc_code", S), ("rxnorm_code", S), ("data_source", S),
)

ICD_HCC_MAP = _schema(
    ("payment_year", I), ("diagnosis_code", S), ("hcc_v24", S), ("hcc_v24_flag", S),
    ("hcc_v28", S), ("hcc_v28_flag", S),
)

HCC_COEFFICIENTS = _schema(
    ("factor_set", S), ("model_version", S), ("factor_type", S), ("enrollment_status", S),
    ("plan_segment", S), ("gender", S), ("age_group", S), ("medicaid_status", S),
    ("dual_status", S), ("orec", S), ("institutional_status", S), ("short_name", S),
    ("description", S), ("hcc_code", S), ("hcc_code_1", S), ("hcc_code_2", S),
    ("payment_hcc_count", S), ("coefficient", T.DoubleType()),
)

HIERARCHY_ENTRY = T.StructType([
    T.StructField("hcc_hierarchy_group", S, True),
    T.StructField("hcc_hierarchy_group_rank", I, True),
])

HCC_CATALOG = _schema(
    ("model_version", S), ("hcc_code", S), ("hcc_description", S),
    ("hccs_to_exclude", T.ArrayType(S, True)),
    ("hierarchy", T.ArrayType(HIERARCHY_ENTRY, True)),
    ("chronic_flag", I),
)

CODE_LISTS = _schema(
    ("list_name", S), ("code_system", S), ("code", S), ("payment_year", I),
    ("included_flag", S), ("concept_oid", S), ("map_target", S), ("map_group", S),
    ("map_rule", S),
)

# Recapture evidence supplied from outside (for example a chart review
# vendor). Appended to the suspect evidence as given.
EXTERNAL_SUSPECTS = _schema(
    ("person_id", S), ("payer", S), ("data_source", S), ("claim_id", S),
    ("recorded_date", D), ("model_version", S), ("hcc_code", S), ("hcc_description", S),
    ("reason", S), ("hcc_type", S), ("hcc_source", S),
    ("suspect_hcc_flag", I), ("eligible_claim_flag", I),
)

# Replacement chronic list supplied by a user.
CHRONIC_HCCS = _schema(("model_version", S), ("hcc_code", S), ("chronic_flag", I))

TABLES: dict[str, T.StructType] = {
    "patient": PATIENT,
    "eligibility": ELIGIBILITY,
    "member_month": MEMBER_MONTH,
    "medical_claim": MEDICAL_CLAIM,
    "claim_receipt": CLAIM_RECEIPT,
    "conditions": CONDITIONS,
    "lab_result": LAB_RESULT,
    "observation": OBSERVATION,
    "pharmacy_claim": PHARMACY_CLAIM,
    "medication": MEDICATION,
    "icd_hcc_map": ICD_HCC_MAP,
    "hcc_coefficients": HCC_COEFFICIENTS,
    "hcc_catalog": HCC_CATALOG,
    "code_lists": CODE_LISTS,
}

# Reference tables: fixed in size whatever the member volume, so they may be
# broadcast once their row count has been checked.
REFERENCE_TABLES = ("icd_hcc_map", "hcc_coefficients", "hcc_catalog", "code_lists")

MEMBER_KEY = ["person_id", "payer", "data_source"]
PERSON_KEY = ["person_id", "data_source"]
