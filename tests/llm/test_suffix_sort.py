import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pytest

from sluice.llm.jobs import repeated_passages
from sluice.llm.suffix_sort import remove_repeated_windows
from tests.helpers import assert_rows, table_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def brute_force_deduplicate(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + window] for t in texts for pos in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                keep_mask[pos : pos + window] = bytes(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    passage = generate_prose(300, 1).encode("ascii", "ignore").decode()
    long_text = generate_prose(30_000, 901)
    texts = [
        *(
            f"{generate_prose(90, 10 + n)}{n}{passage[:700]}{n}{generate_prose(90, 20 + n)}"
            for n in range(5)
        ),
        *(f"{n}{passage[800:1200]}{n}" for n in range(2)),
        *(f"{n}{passage[1250:1649]}{n}" for n in range(2)),
        generate_prose(100, 2) + "|" + generate_prose(100, 2),
        "ab" * 200,
        "xy" * 201,
        "é" + long_text[120_000:126_000] + "è",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_rows(
        remove_repeated_windows(documents(spark, rows)),
        brute_force_deduplicate(rows, 400),
    )


@pytest.mark.parametrize("window, max_bucket", [(3, 4096), (27, 2)])
def test_near_duplicates_match_brute_force_including_split_buckets(
    spark, window, max_bucket
):
    rng = random.Random(window)
    base = rng.choices("ab", k=300)
    rows = [
        (
            n,
            "".join(
                rng.choice("abcdefgh") if rng.random() < 0.03 else c for c in base[n:]
            ),
        )
        for n in range(40)
    ]
    result = remove_repeated_windows(documents(spark, rows), window, max_bucket)
    assert_rows(result, brute_force_deduplicate(rows, window))


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in table_rows(data_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            bool(spans),
        )
        for doc_id, size, spans, deduped in brute_force_deduplicate(rows, 400)
    ]
    assert_rows(repeated_passages(spark, data_dir), expected)
