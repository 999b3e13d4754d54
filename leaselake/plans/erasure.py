"""Erasing the personal data of people who asked for it, in every layer that holds it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.functions.text import digits_only
from leaselake.operators.joins import enrich
from leaselake.sources.lake import AUDIT, BRONZE, GOLD, LANDING, SILVER, Lake

#: Ids of everyone erased so far; ids alone are not personal data here.
ERASED = "erased_people"
#: Up to so many ids are sent to every task (some 250 MB), so that the tables are
#: rewritten where they lie; more are joined by a shuffle of the tables.
SENT_IDS = 4_000_000
PERSONAL = ("person_name", "tax_id", "birth_date", "address", "phone", "sex")
#: Where personal data lies: layer, table, its name in reports, the person's id,
#: and the name, tax id and birth date with all other columns to erase.
HOLDERS = (
    (LANDING, "rent_person", "rent_person", "person_id", PERSONAL),
    (BRONZE, "rent_person", "bronze_person", "person_id", PERSONAL),
    (SILVER, "rent_person", "silver_person", "person_id", PERSONAL),
    (GOLD, "dim_person", "dim_person", "person_id", PERSONAL[:3]),
    (SILVER, "rent_lease", "silver_lease", "tenant_id", ("tenant_name", *(f"tenant_{c}" for c in PERSONAL[1:]))),
)


def erase_people(lake: Lake, requests: DataFrame) -> list[str]:
    """Set name, tax id, birth date, address, phone and sex to NULL for the
    people in ``requests`` (``person_id``) and everyone registered with the
    digits of a requester's tax id. Rows, ids and all other values stay, so no
    report total changes, and a second run changes nothing.

    The ids are stored first: once the landing table is erased, it no longer
    tells who shares a tax id, so a run that stopped midway is finished by the
    next one. Older versions of the tables are deleted where this run wrote
    them; the folders of earlier runs are returned and must be deleted by
    whoever runs the lake, as they still hold the data.
    """
    people = lake.read(LANDING, "rent_person").select("person_id", digits_only("tax_id").alias("digits"))
    asked = requests.select("person_id").distinct()
    shared = people.join(asked, "person_id", "left_semi").where("digits != ''").select("digits").distinct()
    found = asked.unionByName(people.join(shared, "digits", "left_semi").select("person_id"))
    if lake.exists(AUDIT, ERASED):
        found = found.unionByName(lake.read(AUDIT, ERASED))
    number = lake.overwrite(found.where("person_id IS NOT NULL").distinct(), AUDIT, ERASED)
    erased = lake.read(AUDIT, ERASED).withColumn("gone", F.lit(True))
    erased = F.broadcast(erased) if number <= SENT_IDS else erased
    left = []
    for layer, table, _, key, columns in HOLDERS:
        rows, gone = lake.read(layer, table), "__gone"
        marked = enrich(rows, erased, key, "person_id", {"gone": gone})
        emptied = {c: F.when(F.col(gone).isNull(), F.col(c)) for c in columns}
        lake.overwrite(marked.withColumns(emptied).select(*rows.columns), layer, table)
        left += lake.discard_superseded(layer, table)
    return left


def personal_data(lake: Lake) -> DataFrame:
    """What each table holds of each person: name, tax id, birth date as text, and its number of rows."""
    held = []
    for layer, table, name, key, (person, tax_id, birth_date, *_) in HOLDERS:
        rows = lake.read(layer, table).groupBy(F.col(key).alias("person_id")).agg(
            F.min(person).alias("person_name"), F.min(tax_id).alias("tax_id"),
            F.min(F.col(birth_date).cast("string")).alias("birth_date"), F.count(F.lit(1)).alias("row_count"),
        )
        held.append(rows.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, held)
