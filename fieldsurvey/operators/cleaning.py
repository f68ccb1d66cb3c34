"""Well-test diagnostics and repairs, and staff record cleaning.

The diagnostics read the raw pollution table; the repairs return the whole
corrected table as a new DataFrame (Parquet tables are immutable, so an
in-place update becomes a projection). Every function here is a narrow
transformation: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.functions import equals_ignoring_case

# The contamination limit for biological readings (CFU/mL).
BIOLOGICAL_LIMIT = 0.01

# Descriptions that wrongly start with "Clean" before a bacterium, and their repair.
DESCRIPTION_FIXES = {
    "Clean Bacteria: E. coli": "Bacteria: E. coli",
    "Clean Bacteria: Giardia Lamblia": "Bacteria: Giardia Lamblia",
}

# Lab findings that always put a well on the biological watch list.
WATCHLIST_DESCRIPTIONS = ("Parasite: Cryptosporidium", "biologically contaminated")

CONTAMINATED_BIOLOGICAL = "Contaminated: Biological"


def _labelled_clean(poll: DataFrame) -> Column:
    return equals_ignoring_case(poll["results"], "Clean")


def _clean_prefix_with_more(poll: DataFrame) -> Column:
    # 'Clean' followed by at least one more character, ignoring case.
    return poll["description"].ilike("clean_%")


def false_clean_wells(poll: DataFrame, limit: float = BIOLOGICAL_LIMIT) -> DataFrame:
    """Tests labelled clean whose reading is above the limit and whose description starts with Clean."""
    return poll.where(
        (poll["biological"] > F.lit(limit))
        & _labelled_clean(poll)
        & poll["description"].ilike("clean%")
    )


FALSE_CLEAN_WELLS_SQL = """
SELECT * FROM well_pollution
WHERE biological > 0.01 AND lower(results) = 'clean' AND lower(description) LIKE 'clean%'
"""


def mislabelled_wells(poll: DataFrame, limit: float = BIOLOGICAL_LIMIT) -> DataFrame:
    """Tests whose description wrongly starts with Clean plus more text, or whose
    clean result contradicts a reading above the limit."""
    return poll.where(
        _clean_prefix_with_more(poll) | (_labelled_clean(poll) & (poll["biological"] > F.lit(limit)))
    )


MISLABELLED_WELLS_SQL = """
SELECT * FROM well_pollution
WHERE lower(description) LIKE 'clean_%'
   OR (lower(results) = 'clean' AND biological > 0.01)
"""


def clean_labelled_wells(poll: DataFrame, limit: float = BIOLOGICAL_LIMIT) -> DataFrame:
    """Tests whose description starts with Clean plus more text, or labelled
    clean with a reading strictly below the limit."""
    return poll.where(
        _clean_prefix_with_more(poll) | (_labelled_clean(poll) & (poll["biological"] < F.lit(limit)))
    )


CLEAN_LABELLED_WELLS_SQL = """
SELECT * FROM well_pollution
WHERE lower(description) LIKE 'clean_%'
   OR (lower(results) = 'clean' AND biological < 0.01)
"""


def biological_watchlist(
    poll: DataFrame,
    descriptions: Sequence[str] = WATCHLIST_DESCRIPTIONS,
    limit: float = BIOLOGICAL_LIMIT,
) -> DataFrame:
    """Tests with a listed description (whole value, ignoring case), or clean
    labels with a reading above the limit."""
    listed = F.lower(poll["description"]).isin([d.lower() for d in descriptions])
    return poll.where(listed | (_labelled_clean(poll) & (poll["biological"] > F.lit(limit))))


BIOLOGICAL_WATCHLIST_SQL = """
SELECT * FROM well_pollution
WHERE lower(description) IN ('parasite: cryptosporidium', 'biologically contaminated')
   OR (lower(results) = 'clean' AND biological > 0.01)
"""


def fix_pollution_descriptions(poll: DataFrame, fixes: dict[str, str] = DESCRIPTION_FIXES) -> DataFrame:
    """Replace each description equal (ignoring case) to a key of ``fixes`` by its value."""
    lowered = F.lower(poll["description"])
    expr: Column | None = None
    for wrong, right in fixes.items():
        cond = lowered == F.lit(wrong.lower())
        expr = F.when(cond, F.lit(right)) if expr is None else expr.when(cond, F.lit(right))
    fixed = poll["description"] if expr is None else expr.otherwise(poll["description"])
    return poll.withColumn("description", fixed)


def fix_pollution_results(poll: DataFrame, limit: float = BIOLOGICAL_LIMIT) -> DataFrame:
    """Mark clean-labelled tests above the limit as biologically contaminated.

    A NULL reading or result changes nothing; other results keep their case.
    """
    wrong = _labelled_clean(poll) & (poll["biological"] > F.lit(limit))
    return poll.withColumn(
        "results", F.when(wrong, F.lit(CONTAMINATED_BIOLOGICAL)).otherwise(poll["results"])
    )


def repair_well_pollution(poll: DataFrame, limit: float = BIOLOGICAL_LIMIT) -> DataFrame:
    """The repaired pollution table: descriptions first, then results. Idempotent."""
    return fix_pollution_results(fix_pollution_descriptions(poll), limit)


REPAIRED_WELL_POLLUTION_SQL = """
SELECT source_id,
       CASE WHEN lower(description) = 'clean bacteria: e. coli' THEN 'Bacteria: E. coli'
            WHEN lower(description) = 'clean bacteria: giardia lamblia' THEN 'Bacteria: Giardia Lamblia'
            ELSE description END AS description,
       biological,
       CASE WHEN lower(results) = 'clean' AND biological > 0.01 THEN 'Contaminated: Biological'
            ELSE results END AS results
FROM well_pollution
"""


def _email_steps(name: Column, domain: str) -> tuple[Column, Column, Column]:
    dotted = F.replace(name, F.lit(" "), F.lit("."))
    lowered = F.lower(dotted)
    return dotted, lowered, F.concat(lowered, F.lit("@" + domain))


def employee_emails(emp: DataFrame, domain: str) -> DataFrame:
    """Each staff member's email address derived from the name, step by step."""
    dotted, lowered, email = _email_steps(emp["employee_name"], domain)
    return emp.select(
        "assigned_employee_id",
        "employee_name",
        dotted.alias("dotted_name"),
        lowered.alias("lower_name"),
        email.alias("new_email"),
    )


EMPLOYEE_EMAILS_SQL = """
SELECT assigned_employee_id, employee_name,
       replace(employee_name, ' ', '.') AS dotted_name,
       lower(replace(employee_name, ' ', '.')) AS lower_name,
       lower(replace(employee_name, ' ', '.')) || '@water.example.org' AS new_email
FROM employee
"""


def phone_profile(emp: DataFrame) -> DataFrame:
    """The stored phone number, its length in UTF-8 bytes and its space-trimmed form."""
    return emp.select(
        "assigned_employee_id",
        "phone_number",
        F.octet_length("phone_number").cast("int").alias("phone_length"),
        F.trim(emp["phone_number"]).alias("trimmed_phone"),
    )


PHONE_PROFILE_SQL = """
SELECT assigned_employee_id, phone_number,
       CAST(strlen(phone_number) AS INTEGER) AS phone_length,
       trim(phone_number, ' ') AS trimmed_phone
FROM employee
"""


def backfill_emails(emp: DataFrame, domain: str) -> DataFrame:
    """Overwrite every email with the address derived from the name."""
    return emp.withColumn("email", _email_steps(emp["employee_name"], domain)[2])


def trim_phones(emp: DataFrame) -> DataFrame:
    """Remove leading and trailing spaces (not tabs) from every phone number."""
    return emp.withColumn("phone_number", F.trim(emp["phone_number"]))


def clean_employee_records(emp: DataFrame, domain: str) -> DataFrame:
    """The cleaned staff table: emails backfilled, phones trimmed. Idempotent."""
    return trim_phones(backfill_emails(emp, domain)).select(*emp.columns)


CLEAN_EMPLOYEE_RECORDS_SQL = """
SELECT assigned_employee_id, employee_name, trim(phone_number, ' ') AS phone_number,
       lower(replace(employee_name, ' ', '.')) || '@water.example.org' AS email,
       position, town_name
FROM employee
"""


def tipoff_employees(
    emp: DataFrame,
    position: str = "Field Surveyor",
    digits: Sequence[str] = ("86", "11"),
    initials: Sequence[str] = ("A", "M"),
    literal: bool = False,
) -> DataFrame:
    """Staff in ``position`` whose phone contains any of ``digits`` and whose
    surname (the text after the last space) starts with one of ``initials``.

    ``literal=True`` applies the looser pattern instead: an initial anywhere
    after the first character of the name.
    """
    phone = emp["phone_number"]
    phone_match = F.lit(False)
    for d in digits:
        phone_match = phone_match | phone.contains(d)
    name = emp["employee_name"]
    if literal:
        name_match = F.lit(False)
        for i in initials:
            name_match = name_match | name.ilike(f"%_{i}%")
    else:
        surname = F.substring_index(name, " ", -1)
        name_match = F.lower(F.substring(surname, 1, 1)).isin([i.lower() for i in initials])
    return emp.where(equals_ignoring_case(emp["position"], position) & phone_match & name_match)


TIPOFF_EMPLOYEES_SQL = """
SELECT * FROM employee
WHERE lower(position) = 'field surveyor'
  AND (phone_number LIKE '%86%' OR phone_number LIKE '%11%')
  AND lower(substr(string_split(employee_name, ' ')[-1], 1, 1)) IN ('a', 'm')
"""


def employees_per_town(emp: DataFrame) -> DataFrame:
    """Staff per home town (same-named towns merge; NULL is its own row)."""
    return emp.groupBy("town_name").agg(F.count(F.lit(1)).alias("employee_count"))


EMPLOYEES_PER_TOWN_SQL = "SELECT town_name, count(*) AS employee_count FROM employee GROUP BY town_name"
