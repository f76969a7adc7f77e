"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session

TABLES = ["ad_clicks", "ad_catalog", "movie_ratings", "playlist_lines", "news_titles",
          "corpus_sentences", "cloze_passages", "cloze_options", "cloze_keys", "digit_images"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a fresh local folder stands in for the
    # cluster's shared checkpoint folder.
    ckpt = tempfile.mkdtemp(prefix="tessera-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=ckpt,
                            driver_memory="8g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return data_dir("odd")
