"""Jobs that audit and normalize posting locations."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import places
from jobloom.plans.inputs import load_gazetteer
from jobloom.sources.schemas import POSTINGS
from jobloom.sources.scratch import materialize_as_parquet
from jobloom.sources.store import Store
from jobloom.vocabulary import BoardConfig

_CHANGE_COLUMNS = ("id", "old_location", "location", "changed")


def normalize_places(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Map each distinct stored location to its canonical city.

    Addresses, lists and aliases resolve to a single gazetteer name. Foreign locations map to
    'Unknown'.
    """
    return _build_place_map(Store(spark, data_dir, store_dir), board).select(
        "location", "city"
    )


def tidy_places(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview ``remap_places_scoped``: map each location of done postings to its normalized form."""
    return places.build_normalized_place_map(
        Store(spark, data_dir, store_dir).read(POSTINGS)
    )


def normalization_audit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Preview ``remap_places``: count the spellings and postings that would map to each city."""
    return places.normalization_audit(
        _build_place_map(Store(spark, data_dir, store_dir), board)
    )


def remap_places(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Rewrite every stored location to its canonical city, and return the old and new values.

    Also writes the reports ``changed_places`` and ``postings_per_city``.
    """
    store = Store(spark, data_dir, store_dir)
    mapping = materialize_as_parquet(_build_place_map(store, board), "place-map")
    remapped = places.apply_place_map(store.read(POSTINGS), mapping)
    reports = {
        "changed_places": places.changed_places(mapping),
        "postings_per_city": places.postings_per_city(mapping),
    }
    store.commit(replace={POSTINGS: remapped}, reports=reports)
    return remapped.select(*_CHANGE_COLUMNS)


def remap_places_scoped(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalize the locations found on done postings across all postings, without a gazetteer.

    Also writes the reports ``changed_places`` and ``location_totals``.
    """
    store = Store(spark, data_dir, store_dir)
    mapping = materialize_as_parquet(
        places.build_normalized_place_map(store.read(POSTINGS)), "place-map"
    )
    remapped = places.apply_place_map(store.read(POSTINGS), mapping)
    reports = {
        "changed_places": places.changed_places(mapping),
        "location_totals": places.location_totals(remapped),
    }
    store.commit(replace={POSTINGS: remapped}, reports=reports)
    return remapped.select(*_CHANGE_COLUMNS)


def location_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check location completeness on done postings to assess the reliability of location reports.

    The 'completeness' section counts each type of missing location, and 'top' lists the 15 most
    common locations.
    """
    return places.location_check(Store(spark, data_dir, store_dir).read(POSTINGS))


def location_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count done postings per location, sorted by name for manual review of spelling variants.

    The row flagged ``is_total`` holds the grand total.
    """
    return places.location_totals(Store(spark, data_dir, store_dir).read(POSTINGS))


def _build_place_map(store: Store, board: BoardConfig) -> DataFrame:
    return places.place_map(store.read(POSTINGS), load_gazetteer(store, board))
