"""Feed rules on small hand-built rows, checked against brute-force Python models."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from wreckyard import schemas
from wreckyard.operators import feed as feed_ops
from wreckyard.sources import read_feed

T0 = dt.datetime(2025, 1, 1)


def walk(entries, stored_ids=(), stored_hashes=()):
    """Sequential model: take an entry when neither its id nor its hash was taken or stored."""
    ids, hashes, taken = set(stored_ids), set(stored_hashes), []
    for e in entries:
        if e[0] in ids or e[1] in hashes:
            continue
        ids.add(e[0])
        hashes.add(e[1])
        taken.append(e)
    return taken


def entries_frame(spark, rows):
    """Rows of (killmail_id, kill_hash) in feed order, one page, positions 1..n."""
    data = [(1, 7, 1, i + 1, T0, k, h) for i, (k, h) in enumerate(rows)]
    return spark.createDataFrame(
        data, "run_id bigint, corporation_id bigint, page int, pos int, fetched_at timestamp_ntz, "
              "killmail_id bigint, kill_hash string",
    )


def accepted(spark, rows, stored=()):
    facts = spark.createDataFrame(list(stored), "killmail_id bigint, kill_hash string")
    fresh = feed_ops.drop_known(entries_frame(spark, rows), facts)
    got = feed_ops.first_accepted(fresh).select("pos", "killmail_id", "kill_hash").collect()
    return sorted((r.pos, r.killmail_id, r.kill_hash) for r in got)


def expected(rows, stored=()):
    ids = [s[0] for s in stored]
    hashes = [s[1] for s in stored]
    taken = walk([(k, h, p) for p, (k, h) in enumerate(rows, start=1)], ids, hashes)
    return sorted((p, k, h) for k, h, p in taken)


def test_stored_keys_block_and_repeats_collapse(spark):
    rows = [(1, "b"), (2, "a"), (3, "c"), (3, "c")]
    assert accepted(spark, rows, stored=[(1, "a")]) == [(3, 3, "c")]


def test_chained_claims_keep_the_later_pair(spark):
    # Deduplicating by id and then by hash would lose (2, b).
    assert accepted(spark, [(1, "a"), (2, "a"), (2, "b")]) == [(1, 1, "a"), (3, 2, "b")]


@pytest.mark.parametrize("seed", range(6))
def test_first_accepted_equals_sequential_walk(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 6), rng.choice("abcdef")) for _ in range(rng.randint(5, 25))]
    stored = [(rng.randint(1, 6), rng.choice("abcdef")) for _ in range(rng.randint(0, 2))]
    assert accepted(spark, rows, stored) == expected(rows, stored)


def pages_frame(spark, bodies):
    """``(run_id, corporation_id, page, body)`` tuples to the feed_pages shape."""
    data = [(r, c, p, T0 + dt.timedelta(minutes=p), b) for r, c, p, b in bodies]
    return spark.createDataFrame(data, schemas.FEED_PAGES)


def test_validation_reasons(spark):
    # Made-up feed elements covering each rejection reason.
    elements = [
        "x",
        {"error": None},
        {"killmail_id": 0, "zkb": {"hash": "h", "totalValue": 1.0}},
        {"killmail_id": 5, "zkb": {"hash": "", "totalValue": 1.0}},
        {"killmail_id": 6},
        {"killmail_id": 7, "zkb": {"hash": "h7"}},
        {"killmail_id": 8, "zkb": {"hash": "h8", "totalValue": "12"}},
        {"killmail_id": 9, "zkb": {"hash": "h9", "totalValue": 1234.567}},
    ]
    pages = pages_frame(spark, [
        (1, 7, 1, json.dumps(elements)),
        (1, 7, 2, json.dumps({"error": "rate limited"})),
    ])
    rows = feed_ops.validate_feed(read_feed(pages)).orderBy("page", "pos").collect()
    assert [(r.page, r.pos, r.reason) for r in rows] == [
        (1, 1, "not_object"), (1, 2, "error"), (1, 3, "missing_id"), (1, 4, "missing_hash"),
        (1, 5, "missing_hash"), (1, 6, "missing_value"), (1, 7, "missing_value"), (1, 8, None),
        (2, 0, "error"),
    ]
    assert str(rows[7].total_value) == "1234.57"
    assert rows[8].error == "rate limited"


def test_page_limit_stops_at_empty_page_or_gap(spark):
    entry = json.dumps([{"killmail_id": 1, "zkb": {"hash": "a", "totalValue": 1}}])
    pages = pages_frame(spark, [
        (1, 7, 1, entry), (1, 7, 2, json.dumps({"error": "x"})), (1, 7, 3, entry), (1, 7, 4, "[ ]"), (1, 7, 5, entry),
        (2, 7, 1, entry), (2, 7, 3, entry),
        *[(3, 7, p, entry) for p in range(1, 13)],
    ])
    kept = sorted(tuple(r) for r in feed_ops.limit_pages(pages, 10).collect())
    assert kept == [(1, 7, 1), (1, 7, 2), (1, 7, 3), (2, 7, 1)] + [(3, 7, p) for p in range(1, 11)]
    assert feed_ops.limit_pages(pages, None).where("run_id = 3").count() == 12


def flagged(spark, flags):
    """Entries of one feed with (known, stale, loads) flags, positions in order."""
    data = [(1, 7, page, pos, k, s, l) for (page, pos, k, s, l) in flags]
    return spark.createDataFrame(
        data, "run_id bigint, corporation_id bigint, page int, pos int, known boolean, stale boolean, loads boolean"
    )


def positions(df):
    return sorted((r.page, r.pos) for r in df.collect())


def test_cut_at_third_consecutive_known_entry_across_pages(spark):
    f = [(1, 1, True, False, False), (1, 2, False, False, True), (1, 3, True, False, False),
         (2, 1, True, False, False), (2, 2, True, False, False), (2, 3, False, False, True)]
    assert positions(feed_ops.cut_at_known_run(flagged(spark, f))) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_cut_at_first_stale_unknown_entry(spark):
    f = [(1, 1, False, False, True), (1, 2, True, True, False), (1, 3, False, True, False), (1, 4, False, False, True)]
    assert positions(feed_ops.cut_at_stale(flagged(spark, f))) == [(1, 1), (1, 2)]


def test_cut_after_first_exhausted_page(spark):
    f = [(1, 1, True, False, True), (2, 1, True, False, False), (3, 1, False, False, True)]
    assert positions(feed_ops.cut_at_exhausted_page(flagged(spark, f))) == [(1, 1), (2, 1)]


def test_known_marks_id_or_hash(spark):
    facts = spark.createDataFrame([(1, "a")], "killmail_id bigint, kill_hash string")
    marked = feed_ops.mark_known(entries_frame(spark, [(1, "z"), (2, "a"), (3, "c")]), facts)
    assert sorted((r.killmail_id, r.known) for r in marked.collect()) == [(1, True), (2, True), (3, False)]


def test_rejected_entry_does_not_block_a_later_good_one(spark):
    # The first copy of id 4 has no value; the second is valid and must be accepted.
    pages = pages_frame(spark, [(1, 7, 1, json.dumps([
        {"killmail_id": 4, "zkb": {"hash": "d"}},
        {"killmail_id": 4, "zkb": {"hash": "d", "totalValue": 10}},
    ]))])
    valid = feed_ops.valid_entries(read_feed(pages))
    got = feed_ops.first_accepted(valid).select("pos").collect()
    assert [r.pos for r in got] == [2]


def test_feed_order_uses_fetch_time_first(spark):
    a = (1, 7, 2, T0, json.dumps([{"killmail_id": 1, "zkb": {"hash": "a", "totalValue": 1}}]))
    b = (2, 7, 1, T0 + dt.timedelta(hours=1), json.dumps([{"killmail_id": 1, "zkb": {"hash": "b", "totalValue": 1}}]))
    pages = spark.createDataFrame([a, b], schemas.FEED_PAGES)
    got = feed_ops.first_accepted(feed_ops.valid_entries(read_feed(pages))).select(F.col("kill_hash")).collect()
    assert [r.kill_hash for r in got] == ["a"]


def test_home_corporation_by_latest_name(spark):
    from wreckyard.operators.names import home_corporation_id

    pages = pages_frame(spark, [(1, 7, 1, "[]"), (1, 8, 1, "[]")])
    later = T0 + dt.timedelta(days=1)
    rows = [(7, "Home Co", T0), (9, "Home Co", T0), (8, "Home Co", T0), (8, "Renamed", later)]
    catalog = spark.createDataFrame([("corporation", i, name, None, at) for i, name, at in rows], schemas.CATALOG)
    assert home_corporation_id(pages, catalog, "Home Co") == 7
    with pytest.raises(ValueError):
        home_corporation_id(pages, catalog, "Nobody")


def test_pages_may_start_with_any_white_space_and_hold_null(spark):
    entry = {"killmail_id": 1, "zkb": {"hash": "a", "totalValue": 1}}
    pages = pages_frame(spark, [(1, 7, 1, "\n\t" + json.dumps([entry, None]))])
    got = feed_ops.validate_feed(read_feed(pages)).orderBy("pos").collect()
    assert [(r.is_object, r.reason) for r in got] == [(True, None), (False, "not_object")]


def test_fields_keep_their_json_types(spark):
    # Made-up entries whose fields hold other JSON types than they should.
    entry = {"killmail_id": 1, "zkb": {"hash": "a", "totalValue": 1}}
    elements = [
        json.dumps(entry),
        {"killmail_id": 2, "zkb": {"hash": 17, "totalValue": 1}},
        {"killmail_id": "3", "zkb": {"hash": "c", "totalValue": 1}},
        {"killmail_id": 4, "zkb": {"hash": "d", "totalValue": 2e19}},
        {"killmail_id": 5, "zkb": "none"},
        [entry],
    ]
    pages = pages_frame(spark, [(1, 7, 1, json.dumps(elements)), (1, 7, 2, "not json"), (1, 7, 3, None)])
    got = feed_ops.validate_feed(read_feed(pages)).orderBy("pos").collect()
    assert [r.reason for r in got] == ["not_object", "missing_hash", "missing_id", None, "missing_hash", "not_object"]
    assert [r.is_object for r in got] == [False, True, True, True, True, False]
    assert (got[3].total_value, got[3].total_value_double) == (None, 2e19)


def test_stats_of_no_pages_have_a_total_row(spark):
    pages = spark.createDataFrame([], schemas.FEED_PAGES)
    stored = spark.createDataFrame([], schemas.KILLMAILS)
    got = feed_ops.page_stats(feed_ops.limit_pages(pages, None), read_feed(pages), stored).collect()
    assert [(r.page, r.valid, r.known, r.invalid) for r in got] == [(None, 0, 0, 0)]


def test_first_load_creates_the_warehouse(spark, data_root, tmp_path):
    from wreckyard.plans import ingest
    from wreckyard.sources import TableSet

    src, wh = ingest.open_warehouse(spark, f"{data_root}/sf0.001", str(tmp_path / "new"))
    assert isinstance(src, TableSet)
    stored = ingest.run_ingest(src, wh).accepted.count()
    assert stored > 0
    assert wh.read("killmails").count() == stored
