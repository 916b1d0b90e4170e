import random

import numpy as np
import pyarrow as pa

from tests.support import collect_sorted_rows
from tillhouse.llm.tallies import aggregate_repeated_hashes
from tillhouse.llm.workers import prepare_workers

MEASURES = ("smallest", "earliest_value", "company")
TALLY_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc", "hash", "value", "holders", "earliest", *MEASURES), pa.int64()
    )
)


def test_repeated_hashes_are_aggregated_across_all_tiles(spark):
    rng = random.Random(0)
    entries_by_doc = {-(2**62): []}
    groups = {}
    for doc_id in range(-300, 300):
        rare_entries = [
            [rng.randrange(-20_000, 20_000) * 2**40 + 1, rng.randrange(9)]
            for _ in range(50)
        ]
        entries_by_doc[doc_id] = [
            [0, 3],
            *rare_entries,
            [2**63 - 1, 3],
            [8, doc_id % 4],
            [8, 2],
        ]
        for key, value in entries_by_doc[doc_id]:
            groups.setdefault(key, []).append((doc_id, value))

    prepare_workers(spark)
    aggregated_df = aggregate_repeated_hashes(
        spark.createDataFrame(
            pa.table(
                {"doc": list(entries_by_doc), "entries": list(entries_by_doc.values())}
            )
        ),
        lambda batch: [
            np.array(doc_entries, np.int64)
            for doc_entries in batch["entries"].to_pylist()
        ],
        lambda entries: list(entries.values()),
        TALLY_SCHEMA,
        MEASURES,
    )
    actual = collect_sorted_rows(aggregated_df)

    expected = []
    for key, members in groups.items():
        (earliest_doc_id, earliest_value), min_value = min(members), min(
            value for _, value in members
        )
        aggregates = (len(members), earliest_doc_id, min_value, earliest_value)
        expected += [
            (doc_id, key, value, *aggregates)
            for doc_id, value in members
            if len(members) > 1
        ]
    assert sorted(row[:-1] for row in actual) == sorted(expected)

    group_signatures = {(row[-1], tuple(sorted(groups[row[1]]))) for row in actual}
    assert (
        len(group_signatures)
        == len(dict(group_signatures))
        == len({members for _, members in group_signatures})
    )
