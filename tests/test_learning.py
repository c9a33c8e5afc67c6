"""Evaluate the models on holdout data and on synthetic messages with known patterns."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, pvariance

import numpy as np
import pytest

from tagtide.learning.languages import language_identification
from tagtide.learning.next_minute import board_entry_prediction, tag_count_forecast
from tagtide.learning.pushes import pushed_tag_detection
from tagtide.learning.shapes import trend_shape_clusters
from tagtide.learning.similarity import similar_tags
from tagtide.learning.suggestions import learn_rules, suggest_tags, tag_suggestion
from tagtide.operators.neighbours import nearest_neighbours
from tagtide.sinks.scratch import store
from tests.tables import (
    to_multiset,
    get_first_deliveries,
    create_df,
    message,
    get_period_start,
    read_records,
    collect_records,
    rows,
    extract_tags,
    get_top_items,
    split_words,
    work_done,
)

MINUTE = timedelta(minutes=1)


def get_holdout_cutoff(deliveries):
    return (
        get_period_start(max(row["received_at"] for row in deliveries), 60)
        - 60 * MINUTE
    )


def get_holdout_minutes(deliveries):
    """Yield ``(minute, tag, n, on_board, on_next, next_n)`` for each tag in each holdout minute."""
    counts = defaultdict(Counter)
    for row in deliveries:
        counts[get_period_start(row["received_at"], 60)].update(
            extract_tags(row["text"])
        )
    cutoff = get_holdout_cutoff(deliveries)
    for minute in (cutoff + offset * MINUTE for offset in range(60)):
        current_counts, next_counts = counts[minute], counts[minute + MINUTE]
        leaderboards = dict(get_top_items(current_counts)), dict(
            get_top_items(next_counts)
        )
        yield from (
            (
                minute,
                tag,
                n,
                tag in leaderboards[0],
                tag in leaderboards[1],
                next_counts[tag],
            )
            for tag, n in current_counts.items()
        )


def mean_squared_error(records, prediction_col, label_col):
    return mean((row[prediction_col] - row[label_col]) ** 2 for row in records)


def test_language_identification_is_accurate_on_holdout(spark, sample_dir):
    test_rows = [
        row
        for row in collect_records(language_identification(spark, sample_dir))
        if row["role"] == "test"
    ]
    assert mean(row["lang"] == row["predicted_lang"] for row in test_rows) > 0.95


def test_language_identification_trains_on_earlier_valid_labels_and_uses_full_text(
    spark, data_folder
):
    languages = [
        {"code": code, "status": "beta", "name": code} for code in ("en", "el", "fr")
    ]
    training = [
        message(1, 0, "the cat sat"),
        message(1, 9, "the cat sat", "fr"),
        message(2, 0, "η γάτα κάθισε", "el"),
    ]
    other_messages = [
        message(3, 0, "γάτα", "EN"),
        message(4, 7200, "the cat", "fr"),
        message(5, 7200, "the cat", None),
        message(6, 3600, "@someone " * 3000 + "κάθισε", "en"),
        message(7, 7200, " \n"),
        message(8, 7200, None),
    ]
    expected = [
        (3, "unlabelled", "EN"),
        (4, "test", "fr"),
        (5, "unlabelled", None),
        (6, "test", "en"),
    ]
    for training_messages, predictions in (
        (training, ["el", "en", "en", "el"]),
        ([], [None] * 4),
    ):
        result = language_identification(
            spark,
            data_folder(
                messages=training_messages + other_messages, languages=languages
            ),
        )
        assert rows(result) == to_multiset(
            *[(*row, prediction) for row, prediction in zip(expected, predictions)]
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_board_entry_prediction(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = collect_records(board_entry_prediction(spark, data_dir))
    assert to_multiset(*[tuple(row.values())[:5] for row in result]) == to_multiset(
        *[row[:5] for row in get_holdout_minutes(read_records(data_dir))]
    )
    assert all(0 <= row["probability"] <= 1 for row in result)
    if tables == "sample_dir":
        best_constant_mse = pvariance(int(row["on_next"]) for row in result)
        baseline_mse = min(
            best_constant_mse, mean_squared_error(result, "on_board", "on_next")
        )
        assert mean_squared_error(result, "probability", "on_next") < 0.9 * baseline_mse


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_count_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = collect_records(tag_count_forecast(spark, data_dir))
    assert to_multiset(*[tuple(row.values())[:4] for row in result]) == to_multiset(
        *[
            (*row[:3], row[5])
            for row in get_holdout_minutes(read_records(data_dir))
            if row[3]
        ]
    )
    assert all(0 <= row["forecast"] < float("inf") for row in result)
    if tables == "sample_dir":
        assert mean_squared_error(
            result, "forecast", "next_n"
        ) < 0.8 * mean_squared_error(result, "n", "next_n")


@pytest.mark.parametrize("minutes_in", [0, 100])
def test_forecast_is_robust_to_spike_in_training_data(
    spark, sample_dir, data_folder, minutes_in
):
    deliveries = read_records(sample_dir)
    spike_time = min(row["received_at"] for row in deliveries) + minutes_in * MINUTE
    spike = [
        message(i, 0, "#flood " * 10, received_at=spike_time)
        for i in range(len(deliveries) // 2)
    ]
    result = collect_records(
        tag_count_forecast(spark, data_folder(messages=deliveries + spike))
    )
    assert mean_squared_error(result, "forecast", "next_n") < 0.6 * mean_squared_error(
        result, "n", "next_n"
    )


@pytest.mark.parametrize(
    "query, guess",
    [(board_entry_prediction, "probability"), (tag_count_forecast, "forecast")],
)
def test_predictions_have_no_target_leakage(
    spark, sample_dir, data_folder, query, guess
):
    deliveries = read_records(sample_dir)
    cutoff = get_holdout_cutoff(deliveries)
    rewritten = [
        row | {"text": "#other"} if row["received_at"] >= cutoff + MINUTE else row
        for row in deliveries
    ]
    baseline, perturbed = (
        {
            row["tag"]: row[guess]
            for row in collect_records(query(spark, data_dir))
            if row["minute_start"] == cutoff
        }
        for data_dir in (sample_dir, data_folder(messages=rewritten))
    )
    assert baseline and perturbed == pytest.approx(baseline, rel=1e-4)


@pytest.mark.parametrize(
    "query, guess",
    [(board_entry_prediction, "probability"), (tag_count_forecast, "forecast")],
)
def test_constant_feed_yields_constant_predictions(spark, data_folder, query, guess):
    result = collect_records(
        query(
            spark,
            data_folder(
                messages=[message(minute, 60 * minute, "#a") for minute in range(90)]
            ),
        )
    )
    assert [row[guess] for row in result] == pytest.approx([1] * 60)


def test_models_learn_from_sparse_feed(spark, data_folder):
    data_dir = data_folder(
        messages=[message(i, 300 * i, "#a #a #a") for i in range(40)]
    )
    assert all(
        row["forecast"] < 0.5
        for row in collect_records(tag_count_forecast(spark, data_dir))
    )
    assert all(
        row["probability"] < 0.2
        for row in collect_records(board_entry_prediction(spark, data_dir))
    )


def suggestions_by_message(suggestions_df):
    suggestions = defaultdict(list)
    for message_id, _, tag in sorted(rows(suggestions_df).elements()):
        suggestions[message_id].append(tag)
    return suggestions


def test_suggestions_outperform_popularity_baseline(spark, sample_dir):
    deliveries = read_records(sample_dir)
    cutoff = get_holdout_cutoff(deliveries)
    training_counts = Counter()
    holdout_tags = {}
    for row in get_first_deliveries(deliveries):
        if row["received_at"] < cutoff:
            training_counts.update(set(extract_tags(row["text"])))
        elif split_words(row["text"]) != extract_tags(row["text"]):
            holdout_tags[row["message_id"]] = set(extract_tags(row["text"]))
    suggestions = suggestions_by_message(tag_suggestion(spark, sample_dir))
    popular_tags = dict(get_top_items(training_counts, 5)).keys()
    assert suggestions.keys() == holdout_tags.keys()
    assert all(
        len(set(tags) & training_counts.keys()) == len(tags) == 5
        for tags in suggestions.values()
    )
    hits = sum(
        bool(true_tags.intersection(suggestions[message_id]))
        for message_id, true_tags in holdout_tags.items()
    )
    assert hits > 1.6 * sum(
        bool(true_tags & popular_tags) for true_tags in holdout_tags.values()
    )


def test_suggestions_use_words_and_ignore_existing_tags(spark, data_folder):
    training_texts = (
        ["rain " + "padding " * 3000 + "#wet"] * 3
        + ["sun #dry"] * 5
        + [None, "no tags"]
    )
    holdout_texts = [
        "Rain",
        "#dry #new Rain",
        "filler " * 3000 + "rain",
        "unheard",
        "#wet",
        None,
    ]
    deliveries = [message(i, 0, text) for i, text in enumerate(training_texts, 100)]
    deliveries += [message(i, 7200, text, None) for i, text in enumerate(holdout_texts)]
    wet_first = ["#wet", "#dry"]
    suggestions = suggestions_by_message(
        tag_suggestion(spark, data_folder(messages=deliveries))
    )
    assert suggestions == {
        0: wet_first,
        1: wet_first,
        2: wet_first,
        3: ["#dry", "#wet"],
    }


def test_suggestion_scores_include_low_weight_rules(spark):
    rng = random.Random(5)
    schema = "message_id bigint, lang string, text string"
    training_rows = [
        (n, "en", f"w{n % 6} w{rng.randrange(6)} #{rng.randrange(300)}")
        for n in range(3000)
    ]
    test_rows = [
        (n, None, " ".join(f"w{word}" for word in rng.sample(range(6), 1 + n % 5)))
        for n in range(20)
    ]
    rules_df = store(learn_rules(create_df(spark, schema, training_rows)))
    weights = {(cue, tag): weight for cue, tag, weight in rows(rules_df)}
    assert all(
        weights[word, text.split()[-1]] > 0
        for _, _, text in training_rows
        for word in text.split()[:2]
    )

    suggestions = suggestions_by_message(
        suggest_tags(create_df(spark, schema, test_rows), rules_df)
    )
    for message_id, _, text in test_rows:
        scores = {
            f"#{tag}": sum(weights.get((word, f"#{tag}"), 0) for word in text.split())
            for tag in range(300)
        }
        assert [scores[tag] for tag in suggestions[message_id]] == [
            score for _, score in get_top_items(scores, 5)
        ]


def test_suggestions_are_exact_without_shuffling_rules_for_every_message(spark):
    rng = random.Random(9)
    schema = "message_id bigint, lang string, text string"
    words = range(40)
    weights = {
        (f"w{word}", f"#{tag}"): 1 + 10**6 // rank**2
        for word in words
        for rank, tag in enumerate(rng.sample(range(200), 150), 1)
    }
    rules_df = store(
        create_df(
            spark,
            "cue string, tag string, weight long",
            [(*key, n) for key, n in weights.items()],
        )
    )
    test_rows = [
        (n, "en", " ".join(f"w{word}" for word in rng.sample(words, 8)))
        for n in range(1000)
    ]
    with work_done(spark) as metrics:
        suggestions = suggestions_by_message(
            suggest_tags(create_df(spark, schema, test_rows), rules_df)
        )
    for message_id, _, text in test_rows:
        scores = {
            f"#{tag}": sum(weights.get((word, f"#{tag}"), 0) for word in text.split())
            for tag in range(200)
        }
        assert suggestions[message_id] == [tag for tag, _ in get_top_items(scores, 5)]
    assert metrics["rows_shuffled"] < 70 * len(test_rows)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_clusters_fit_trend_shapes(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    counts = defaultdict(lambda: np.zeros(12))
    deliveries = read_records(data_dir)
    start, *_, end = sorted(row["received_at"] for row in deliveries)
    for row in deliveries:
        for tag in extract_tags(row["text"]):
            counts[tag][
                min(11, (row["received_at"] - start) * 12 // (end - start))
            ] += 1

    result = sorted(
        rows(trend_shape_clusters(spark, data_dir, str(tmp_path))).elements()
    )
    expected = sorted(
        (tag, n.sum(), n.argmax()) for tag, n in counts.items() if n.sum() >= 10
    )
    assert [row[:3] for row in result] == expected
    shapes = np.array([counts[row[0]] / row[1] for row in result])
    clusters = np.array([row[3] for row in result])
    centroids = {
        row["cluster"]: row["mean_shape"]
        for row in collect_records(spark.read.parquet(str(tmp_path / "clusters")))
    }
    for cluster in set(clusters):
        assert centroids[cluster] == pytest.approx(
            shapes[clusters == cluster].mean(axis=0)
        )
    assigned_sq_dist = (
        (shapes - [centroids[cluster] for cluster in clusters]) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [((shapes - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95
    assert assigned_sq_dist.sum() <= 0.8 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_single_timestamp_yields_single_cluster(spark, data_folder):
    result = trend_shape_clusters(
        spark, data_folder(messages=[message(1, 0, "#a " * 10 + "#b")])
    )
    assert rows(result) == to_multiset(("#a", 10, 11, 0))


def test_similar_tags_do_not_require_cooccurrence(spark, data_folder):
    rng = random.Random(11)

    def make_text(topic, member):
        topic_words = [f"word{topic}-{rng.randrange(12)}" for _ in range(4)]
        return " ".join(
            [
                *topic_words,
                "the",
                "of",
                f"noise{rng.randrange(500)}",
                f"#{topic}-{member}",
            ]
        )

    texts = [
        make_text(topic, member)
        for topic in "abcdefgh"
        for member in range(6)
        for _ in range(15)
    ]
    deliveries = [
        message(i, 0, text) for i, text in enumerate([*texts, None, "", "#wordless"])
    ]
    result = collect_records(similar_tags(spark, data_folder(messages=deliveries)))
    assert len(result) == 8 * 6 * 5
    assert all(
        row["tag"] != row["other"] and row["tag"][:2] == row["other"][:2]
        for row in result
    )


def test_every_tag_gets_neighbours_regardless_of_distance_from_words(
    spark, data_folder
):
    tags = [f"#t{i:02}" for i in range(25)]
    result = similar_tags(
        spark, data_folder(messages=[message(1, 0, " ".join(["rain", "storm", *tags]))])
    )
    assert rows(result.select("tag")) == {(tag,): 5 for tag in tags}


@pytest.mark.parametrize("count", [1500, 15_000])
def test_neighbour_recall_stays_high_at_scale(spark, count):
    matrix = np.random.default_rng(count).normal(size=(count, 20))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_df(
        spark,
        "item string, vector array<float>",
        zip(map(str, range(count)), matrix.tolist()),
    )
    result = rows(nearest_neighbours(store(vectors_df), 5, block_size=256))
    actual = {(int(item), int(neighbour)) for item, _, neighbour, _ in result}
    expected = {
        (item, neighbour)
        for item in range(1500)
        for neighbour in np.argsort(-matrix @ matrix[item])[1:6]
    }
    assert len(actual) == 5 * count and len(actual & expected) >= 0.9 * len(expected)


def test_shuffled_rows_per_item_are_bounded_with_many_blocks(spark):
    rng, count = np.random.default_rng(6), 20_000
    matrix = np.zeros((count, 64))
    np.put_along_axis(
        matrix, rng.integers(64, size=(count, 4)), rng.normal(size=(count, 4)), axis=1
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = store(
        create_df(
            spark,
            "item string, vector array<float>",
            zip(map(str, range(count)), matrix.tolist()),
        )
    )
    with work_done(spark) as metrics:
        result = rows(nearest_neighbours(vectors_df, 5, block_size=128))
    actual = {(int(item), int(neighbour)) for item, _, neighbour, _ in result}
    expected = {
        (item, neighbour)
        for item in range(500)
        for neighbour in np.argsort(-(matrix @ matrix[item]))[1:6]
    }
    assert len(actual) == 5 * count and len(actual & expected) >= 0.9 * len(expected)
    assert metrics["rows_shuffled"] < 50 * count


@pytest.mark.parametrize("texts", [[], ["#wordless"], ["rain #alone"]])
def test_fewer_than_two_vectors_have_no_neighbours(spark, data_folder, texts):
    assert not rows(
        similar_tags(
            spark, data_folder(messages=[message(1, 0, text) for text in texts])
        )
    )


def test_neighbours_are_independent_of_partitioning(spark):
    matrix = np.random.default_rng(5).normal(size=(3000, 12))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_df(
        spark,
        "item string, vector array<float>",
        zip(map(str, range(len(matrix))), matrix.tolist()),
    )
    first, second = (
        rows(nearest_neighbours(store(vectors_df.repartition(n)), 5, block_size=256))
        for n in (1, 7)
    )
    assert first == second


def test_approximate_neighbours_have_high_recall_and_cover_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    clustered = np.repeat(rng.normal(size=(200, 32)), 10, axis=0) + rng.normal(
        scale=0.5, size=(2000, 32)
    )
    matrix = np.vstack([clustered, np.ones((1000, 32))])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    items = [(str(i), vector) for i, vector in enumerate(matrix.tolist())]
    vectors_df = store(create_df(spark, "item string, vector array<float>", items))
    result = rows(nearest_neighbours(vectors_df, 3, block_size=256))
    actual = [
        (int(item), int(neighbour), cosine) for item, _, neighbour, cosine in result
    ]

    cosines = matrix @ matrix.T - 2 * np.eye(len(matrix))
    third_best = np.sort(cosines, axis=1)[:, -3]
    assert len(actual) == 3 * len(matrix)
    assert all(
        abs(cosines[item, neighbour] - cosine) < 1e-5
        for item, neighbour, cosine in actual
    )
    assert (
        np.mean(
            [
                cosine > third_best[item] - 1e-5
                for item, _, cosine in actual
                if item < 2000
            ]
        )
        > 0.95
    )


def test_flags_coordinated_posting_but_not_organic_traffic_reposts_or_indiscriminate_spam(
    spark, data_folder
):
    def make_unique_word(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    posts = [(f"{make_unique_word(i)} #ring", i % 4, None) for i in range(100)]
    posts += [(f"vote now @u{i} #script", 10 + i % 8, None) for i in range(100)]
    posts += [(f"{make_unique_word(i)} #crowd", 100 + i, None) for i in range(700)]
    posts += [("the same words #wave", 1000 + i, 1) for i in range(700)]
    posts += [
        (f"x{make_unique_word(i)} #ring #script #crowd #wave", 99, None)
        for i in range(30)
    ]
    posts += [(f"y{make_unique_word(i)} #crowd #wave", 99, None) for i in range(300)]
    posts += (
        [("#few", 50, None)] * 2 + [("#nobody", None, None)] * 50 + [(None, None, None)]
    )
    deliveries = [
        message(i, i * 37 % 1800, text, author_id=author, repost_of=original)
        for i, (text, author, original) in enumerate(posts)
    ]
    result = {
        row["tag"]: row
        for row in collect_records(
            pushed_tag_detection(spark, data_folder(messages=deliveries * 2))
        )
    }
    assert {tag for tag, row in result.items() if row["pushed"]} == {"#ring", "#script"}
    assert len(result) == 6 and all(0 <= row["score"] <= 1 for row in result.values())
    assert (
        result["#ring"]["messages"],
        result["#ring"]["authors"],
        result["#ring"]["repetition"],
    ) == (130, 5, 0)
    assert result["#script"]["repetition"] == pytest.approx(99 / 140)


def test_manipulation_signals_match_brute_force(spark, awkward_dir):
    tag_uses = defaultdict(list)
    tag_counts = defaultdict(Counter)
    author_activity = defaultdict(Counter)
    for row in get_first_deliveries(read_records(awkward_dir)):
        hour = get_period_start(row["received_at"], 3600)
        for tag in set(extract_tags(row["text"])):
            tag_uses[hour, tag].append(
                (row["author_id"], get_period_start(row["received_at"], 300))
            )
            tag_counts[hour, row["lang"]][tag] += 1
            author_activity[hour][row["author_id"]] += 1

    result = rows(pushed_tag_detection(spark, awkward_dir))
    trending = {
        (hour, tag)
        for (hour, _), counts in tag_counts.items()
        for tag, _ in get_top_items(counts)
    }
    assert to_multiset(*[row[:2] for row in result.elements()]) == to_multiset(
        *trending
    )
    for hour, tag, message_count, author_count, authorship, timing, *_ in result:
        authored_uses = [use for use in tag_uses[hour, tag] if use[0] is not None]
        uses_by_author, tag_share = (
            Counter(author for author, _ in authored_uses),
            message_count / author_activity[hour].total(),
        )
        excess_uses = sum(
            max(0, n - 1 - author_activity[hour][author] * tag_share)
            for author, n in get_top_items(uses_by_author)
        )
        assert (message_count, author_count) == (
            len(tag_uses[hour, tag]),
            len(uses_by_author),
        )
        assert authorship == pytest.approx(excess_uses / (message_count + 10))
        assert timing == pytest.approx(
            (len(authored_uses) - len(set(authored_uses))) / (message_count + 10)
        )
