"""Loaders for operator inputs shared across jobs."""

from pyspark.sql import DataFrame

from jobloom.operators.discovery import extract_page_links
from jobloom.operators.inference import RecordedModel
from jobloom.sources.lookups import Gazetteer, Roles
from jobloom.sources.schemas import (
    FETCH_LOG,
    LISTING_PAGES,
    MODEL_REPLIES,
    PLACE_NAMES,
    ROLE_NAMES,
)
from jobloom.sources.store import Store
from jobloom.sources.tables import repartition_if_small
from jobloom.vocabulary import BoardConfig


def load_gazetteer(store: Store, board: BoardConfig = BoardConfig()) -> Gazetteer:
    return Gazetteer.load(store.feed(PLACE_NAMES), board)


def roles(store: Store, board: BoardConfig = BoardConfig()) -> Roles:
    return Roles.load(store.feed(ROLE_NAMES), board)


def load_page_links(store: Store, board: BoardConfig = BoardConfig()) -> DataFrame:
    return extract_page_links(repartition_if_small(store.feed(LISTING_PAGES)), board)


def load_fetches(store: Store) -> DataFrame:
    return repartition_if_small(store.feed(FETCH_LOG))


def replies(store: Store) -> DataFrame:
    return repartition_if_small(store.feed(MODEL_REPLIES))


def load_recorded_model(store: Store) -> RecordedModel:
    return RecordedModel(store.feed(MODEL_REPLIES))
