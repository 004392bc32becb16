from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows, select
from tests.inputs import DAY, T0
from tidemart.plans.behaviour.audience import (
    channel_overlap_approx,
    dwell_time_quantiles,
    rolling_visitors_approx,
)
from tidemart.plans.behaviour.devices import (
    bounce_events,
    device_burst_alerts,
    device_gap_sessions,
)
from tidemart.plans.behaviour.identity import identity_clusters
from tidemart.plans.behaviour.search import (
    keyword_smart_segmentation,
    search_phrase_keywords,
)
from tidemart.plans.behaviour.sessions import page_conversion_chance, sku_browse_rank


def test_late_view_merges_existing_sessions(spark, inputs, output):
    for offset_seconds in (0, 1800, 3600):
        inputs.view("m", offset_seconds)
    assert device_gap_sessions(spark, inputs.deliver(), output).count() == 3
    inputs.view("m", 1801)
    assert_rows_equal(
        device_gap_sessions(spark, inputs.deliver(), output).select(
            "start_ts", "pv_ct"
        ),
        [(T0 * 1000, 1), ((T0 + 1800) * 1000, 3)],
    )


def test_bounce_is_retracted_when_next_view_arrives(spark, inputs, output):
    for mid in ("stays", "slow", "enters again"):
        inputs.view(mid, -5)
    assert bounce_events(spark, inputs.deliver(), output).count() == 3
    inputs.view("stays", 5, page={"last_page_id": "home"})
    inputs.view("slow", 5.001, page={"last_page_id": "home"})
    second_entry_seq = inputs.view("enters again", 0)
    bounces_df = bounce_events(spark, inputs.deliver(), output).select("seq", "reason")
    assert_rows_equal(
        bounces_df, [(2, "timeout"), (3, "new_entry"), (second_entry_seq, "timeout")]
    )


def test_late_view_before_midnight_triggers_next_day_burst_alert(spark, inputs, output):
    for mid in ("inside", "outside") * 30:
        inputs.view(mid, 30)
    assert device_burst_alerts(spark, inputs.deliver(), output).isEmpty()
    inputs.view("inside", -29.999)
    inputs.view("outside", -30)
    alerts_df = device_burst_alerts(spark, inputs.deliver(), output)
    assert_rows_equal(
        alerts_df.select("mid", "fast_ct", "peak_rate"), [("inside", 30, 31)]
    )


def test_longest_match_segmentation_covers_entire_phrase(spark, inputs):
    inputs.rows["search_lexicon"] = [
        {"word": word} for word in ("手机", "手机壳", "苹果", "苹果", " 红色", "", None)
    ]
    phrases = ["红色手机壳iPhone15 手机", "???", "手机" * 20_000 + "苹果"]
    for phrase in phrases:
        inputs.search(phrase)
    keywords_by_phrase = defaultdict(dict)
    for phrase, keyword, position, _ in search_phrase_keywords(
        spark, inputs.deliver()
    ).collect():
        keywords_by_phrase[phrase][position] = keyword
    assert [keywords_by_phrase[phrase] for phrase in phrases] == [
        {1: "红", 2: "色", 3: "手机壳", 4: "iphone15", 5: "手机"},
        {None: None},
        {1: "手机", 20_001: "苹果"},
    ]


@pytest.mark.parametrize(
    "phrases, keywords",
    [
        (["研究生命起源"], "研究 生命 起源"),
        (["乒乓球拍卖", "球拍", "拍卖"], "乒乓球 拍卖 球拍 拍卖"),
        (["白天鹅", "天鹅"], "白 天鹅 天鹅"),
        (
            ["三斤苹果 1.5升牛奶 ２５６ ＧＢ", "二十五公斤的苹果"],
            "三斤 苹果 1.5升 牛奶 256gb 二十五公斤 苹果",
        ),
        (
            ["The case for X-45", "5 green", "???", "苹果和苹果"],
            "case x-45 5 green 苹果",
        ),
        pytest.param(["一" * 100_000 + "苹果"], "一" * 100_000 + " 苹果", id="long"),
    ],
)
def test_smart_segmentation(spark, inputs, phrases, keywords):
    words = (
        "研究 研究生 生命 起源 乒乓 乒乓球 球拍 拍卖 白天 天鹅 苹果 牛奶 公斤".split()
    )
    inputs.rows["search_lexicon"] = [{"word": word} for word in [*words, "苹果", None]]
    for phrase in phrases:
        inputs.search(phrase)
    counts_df = keyword_smart_segmentation(spark, inputs.deliver()).select(
        "keyword", "keyword_count"
    )
    assert_rows_equal(counts_df, list(Counter(keywords.split()).items()))


@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_identity_clusters_match_brute_force(spark, datasets, dataset):
    device_user_pairs = select(
        "SELECT DISTINCT 'device:' || mid, 'user:' || uid FROM valid_logs",
        datasets[dataset],
    )
    user_counts = Counter(device for device, user in device_user_pairs if user)
    edges = [
        (device, user)
        for device, user in device_user_pairs
        if user and user_counts[device] <= 20
    ]
    roots = brute_force.least_members(
        edges + [(node, node) for pair in device_user_pairs for node in pair if node]
    )
    sizes = Counter((root, node.split(":")[0]) for node, root in roots.items())
    assert max(user_counts.values()) > 20
    assert_rows_equal(
        identity_clusters(spark, datasets[dataset]),
        [
            (*node.split(":", 1), root, sizes[root, "device"], sizes[root, "user"])
            for node, root in roots.items()
        ],
    )


def test_browse_rank_matches_brute_force_pagerank(spark, datasets):
    query = """SELECT item, lead(item) OVER (PARTITION BY mid, sid ORDER BY ts, seq) FROM distinct_views
        WHERE sid IS NOT NULL AND page_id = 'good_detail' AND item IS NOT NULL"""
    transitions = select(query, datasets["messy"])
    edges = [
        (source, target)
        for source, target in transitions
        if target not in (None, source)
    ]
    scores = brute_force.page_rank(
        {source for source, _ in transitions}, Counter(edges), 20
    )
    in_degrees = Counter(target for _, target in edges)
    assert_rows_equal(
        sku_browse_rank(spark, datasets["messy"]),
        [(sku, in_degrees[sku], scores[sku]) for sku in scores],
    )


@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_conversion_probabilities_match_brute_force(spark, datasets, dataset):
    query = """SELECT ch, page_id, lead(page_id) OVER (PARTITION BY mid, sid, ch ORDER BY ts, seq) FROM distinct_views
        WHERE sid IS NOT NULL AND ch IS NOT NULL AND page_id IS NOT NULL"""
    transitions_by_channel = defaultdict(Counter)
    for channel, page, target in select(query, datasets[dataset]):
        transitions_by_channel[channel][page, target] += 1
    expected = [
        (ch, *row)
        for ch, transitions in transitions_by_channel.items()
        for row in brute_force.absorption_probabilities(transitions, "payment", 30)
    ]
    assert_rows_equal(page_conversion_chance(spark, datasets[dataset]), expected)


def test_audience_estimates_stay_accurate_beyond_sketch_capacity(spark, inputs):
    visits = {
        ("web", 0): range(40_000),
        ("web", 6): range(30_000, 45_000),
        ("web", 7): range(2),
    }
    visits |= {
        ("app", 0): range(35_000, 55_000),
        ("App", 0): range(-3, 0),
        (None, 0): range(5),
    }
    for (channel, day), visitor_ids in visits.items():
        for visitor_id in visitor_ids:
            inputs.view(str(visitor_id), day * DAY, uid=str(visitor_id), ch=channel)
    input_dir = inputs.deliver()

    def get_visitors(channel, first_day=0, last_day=7):
        return {
            visitor_id
            for day in range(first_day, last_day + 1)
            for visitor_id in visits.get((channel, day), [])
        }

    rolling_rows = collect_rows(rolling_visitors_approx(spark, input_dir))
    assert len(rolling_rows) == len(visits)
    for dt, channel, views, daily_visitors, weekly_visitors in rolling_rows:
        day = (dt - min(row[0] for row in rolling_rows)) // timedelta(days=1)
        assert (
            views
            == len(visits[channel, day])
            == pytest.approx(daily_visitors, rel=0.03)
        )
        assert weekly_visitors == pytest.approx(
            len(get_visitors(channel, day - 6, day)), rel=0.03
        )

    overlaps = sorted(collect_rows(channel_overlap_approx(spark, input_dir)))
    assert [row[:2] for row in overlaps] == list(combinations(["App", "app", "web"], 2))
    for channel_a, channel_b, approx_union, approx_intersection in overlaps:
        exact_union = len(get_visitors(channel_a) | get_visitors(channel_b))
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, len(get_visitors(channel_a) & get_visitors(channel_b))),
            abs=0.03 * exact_union,
        )


@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_quantiles_are_observed_values_within_rank_error(spark, datasets, dataset):
    query = "SELECT dt, page_id, list_sort(list(during_time)) FROM page_views WHERE during_time >= 0 GROUP BY ALL"
    groups = {
        (dt, page): dwell_times
        for dt, page, dwell_times in select(query, datasets[dataset])
    }
    for dt, page, count, *quantiles in collect_rows(
        dwell_time_quantiles(spark, datasets[dataset])
    ):
        dwell_times = groups.pop((dt, page))
        assert count == len(dwell_times)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, dwell_time in enumerate(dwell_times, 1)
                if dwell_time == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )
    assert not groups
