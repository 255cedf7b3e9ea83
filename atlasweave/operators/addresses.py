"""Address views over the level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.functions.text import normalize_name

# Levels above a locality, nearest first, as listed in an address row.
ADDRESS_ANCESTORS = ("neighborhood", "municipality", "city", "province", "country")
# Names joined into the one-line label, in order.
LABEL_PARTS = ("locality_name", "neighborhood_name", "city_name", "province_name")


def address_units(levels: dict[str, DataFrame]) -> DataFrame:
    """One row per locality with the id and name of itself and its five ancestors.

    Ancestor ids are the ones stored in the locality row; an id missing from its level
    table gives NULL id and name. Lookups are left joins on unique ids.
    """
    loc = levels["locality"]
    out = loc.select(
        F.col("id").alias("locality_id"),
        F.col("name").alias("locality_name"),
        *[F.col(f"{a}_id").alias(f"_{a}_ref") for a in ADDRESS_ANCESTORS],
    )
    for a in ADDRESS_ANCESTORS:
        names = levels[a].select(F.col("id").alias(f"{a}_id"), F.col("name").alias(f"{a}_name")).dropDuplicates([f"{a}_id"])
        out = out.join(names, out[f"_{a}_ref"] == names[f"{a}_id"], "left").drop(f"_{a}_ref")
    cols = ["locality_id", "locality_name"]
    for a in ADDRESS_ANCESTORS:
        cols += [f"{a}_id", f"{a}_name"]
    return out.select(*cols)


def address_units_flat(address: DataFrame) -> DataFrame:
    """``(locality_id, label)``: locality, neighbourhood, city and province names joined by ', '.

    NULL names are skipped and '' names kept; all NULL gives ''.
    """
    return address.select("locality_id", F.concat_ws(", ", *[F.col(c) for c in LABEL_PARTS]).alias("label"))


def hierarchy_sample(address: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` localities with the smallest ids and their six names, by locality id."""
    return (
        address.orderBy("locality_id")
        .limit(n)
        .select(
            F.col("locality_name").alias("locality"),
            F.col("neighborhood_name").alias("neighborhood"),
            F.col("municipality_name").alias("municipality"),
            F.col("city_name").alias("city"),
            F.col("province_name").alias("province"),
            F.col("country_name").alias("country"),
        )
    )


def validate_addresses(addresses: DataFrame, units: DataFrame) -> DataFrame:
    """Check that each address names exactly one locality of :func:`address_units`.

    ``addresses`` has ``address_id``, ``locality`` and ``province``. Case and outer spaces
    do not matter; a name that is NULL or blank matches nothing. Returns ``address_id``,
    ``n_matches``, ``status`` (valid, ambiguous or unknown) and the ``locality_id`` of a
    valid address. Localities are counted per pair of names first, so a common name does
    not multiply the addresses.
    """
    names = ["locality_name", "province_name"]
    known = units.where("locality_name <> '' AND province_name <> ''").groupBy(*names).agg(F.count("*").alias("n"), F.min("locality_id").alias("only"))
    asked = addresses.select("address_id", normalize_name("locality").alias(names[0]), normalize_name("province").alias(names[1]))
    n = F.coalesce("n", F.lit(0))
    return asked.join(known, names, "left").select(
        "address_id",
        n.alias("n_matches"),
        F.when(n == 0, "unknown").when(n == 1, "valid").otherwise("ambiguous").alias("status"),
        F.when(n == 1, F.col("only")).alias("locality_id"),
    )
