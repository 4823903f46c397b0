import hashlib

import pytest

from tabscout.llm.exact_dedup import mark_exact_duplicates
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, collect_and_check

# A published MD5 collision: two different texts with the same hash (Stevens, 2024).
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for letter in "AE"
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "a third of all rows") for doc_id in range(100, 130)),
    *enumerate(
        [
            MD5_COLLISION_TEXTS[0],
            MD5_COLLISION_TEXTS[1],
            MD5_COLLISION_TEXTS[0],
            "One",
            "one ",
            LONG_TEXT,
            LONG_TEXT + ".",
        ]
    ),
]


def assert_grouped_by_text(actual: list[dict], select_keep_id) -> None:
    for row in actual:
        group = [
            doc_id for doc_id, text, *_ in ROWS if (text or "") == (row["text"] or "")
        ]
        keep_id = select_keep_id(
            (doc_id for doc_id in group if doc_id is not None), default=None
        )
        assert (row["keep_id"], row["group_size"], row["kept"]) == (
            keep_id,
            len(group),
            row["doc_id"] == keep_id,
        )


def test_groups_identical_texts_but_not_hash_collisions(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    assert_grouped_by_text(
        collect_and_check(
            mark_exact_duplicates(documents(spark, ROWS, "Kept", "bytes")), ROWS
        ),
        min,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_keeps_largest_id_with_salted_joins(spark):
    assert_grouped_by_text(
        collect_and_check(
            mark_exact_duplicates(documents(spark, ROWS), keep="largest"), ROWS
        ),
        max,
    )
