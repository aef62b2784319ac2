"""Tests for corpus statistics on small synthetic dialogs and on bundles."""

import statistics
from collections import defaultdict

from botsift.plans import analysis, analysis_sql
from botsift.sources.tables import ParquetTableStore
from tests import file_readers as plain
from tests.support import (
    assert_same_rows,
    append_input_files,
    collect_sorted_rows,
    run_sql,
)


def make_message_rows(dialog_id, texts, participant="0"):
    return [
        (dialog_id, "train", pos, pos, participant, text)
        for pos, text in enumerate(texts)
    ]


def label(dialog_id, is_bot):
    return (dialog_id, 0, is_bot, 1, 1.0)


def test_dialog_stats_exclude_null_texts_and_count_empty_strings(spark, tmp_path):
    data = append_input_files(
        tmp_path,
        dialog_messages=make_message_rows("mixed", ["a,", "я😀", "", None])
        + make_message_rows("blank", [None]),
        train_labels=[label("mixed", 1), label("blank", None)],
    )
    assert_same_rows(
        analysis.dialog_stats(spark, data),
        [
            ("mixed", 4, 4 / 3, 1 / 3, 3, 1, False),
            ("blank", 0, None, None, 0, None, False),
        ],
    )


def test_long_dialogs_require_more_than_five_message_label_pairs(spark, tmp_path):
    messages = (
        make_message_rows("five", "abcde")
        + make_message_rows("six", "abcdef")
        + make_message_rows("doubled", "abc")
    )
    messages += make_message_rows("partly", "abcde") + make_message_rows(
        "partly", "f", participant="1"
    )
    labels = [
        label(dialog_id, 0)
        for dialog_id in ("five", "six", "partly", "doubled", "doubled")
    ]
    data = append_input_files(tmp_path, dialog_messages=messages, train_labels=labels)
    assert_same_rows(
        analysis.long_dialogs(spark, data).select("dialog_id"), [("six",), ("doubled",)]
    )


def test_summary_without_long_dialogs_returns_zeros_and_nulls(spark, tmp_path):
    data = append_input_files(
        tmp_path,
        dialog_messages=make_message_rows("d", "ab"),
        train_labels=[label("d", 1)],
    )
    assert_same_rows(
        analysis.corpus_summary(spark, data), [(0, 0, 0, None, None, None, None)]
    )


def test_correlation_is_null_for_constant_punctuation_ratio(spark, tmp_path):
    data = append_input_files(
        tmp_path,
        dialog_messages=[
            row for n in range(49) for row in make_message_rows(str(n), ".abcdef")
        ],
        train_labels=[label(str(n), n & 1) for n in range(49)],
    )
    assert_same_rows(
        analysis.corpus_summary(spark, data), [(49, 24, 25, 7.0, 1.0, 7.0, None)]
    )


def test_summary_is_written_overwritten_and_published(spark, small_data, tmp_path):
    input_paths = (
        f"{small_data}/dialog_messages.parquet",
        f"{small_data}/train_labels.parquet",
    )
    for _ in range(2):
        analysis.analyze(
            spark, *input_paths, f"{tmp_path}/result", (tmp_path / "bucket").as_uri()
        )
    for output_dir in ("result", "bucket/result"):
        summary_df = spark.read.parquet(f"{tmp_path}/{output_dir}")
        assert_same_rows(summary_df, run_sql(small_data, analysis_sql.CORPUS_SUMMARY))


def test_percentiles_are_observed_values_within_rank_error_bound(spark, data):
    dialogs = run_sql(data, analysis_sql.LONG_DIALOGS).to_pylist()
    result = collect_sorted_rows(analysis.dialog_length_quantiles(spark, data))
    assert len(result) == 24
    for has_bot, metric, pct, size, quantile in result:
        values = sorted(
            dialog[metric] for dialog in dialogs if dialog["has_bot"] == has_bot
        )
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == quantile
        ]
        assert size == len(values)
        assert min(abs(rank - size * pct / 100) for rank in ranks) <= 0.001 * size + 1


def get_long_dialogs(tables):
    labels = defaultdict(list)
    texts = defaultdict(list)
    bot_flags = defaultdict(list)
    for record in tables["ytrain"]:
        labels[record["dialog_id"], int(record["participant_index"])].append(
            int(record["is_bot"])
        )
    for message in tables["train"]:
        dialog_id, _, _, participant, text = plain.message_columns(message)
        for is_bot in labels[dialog_id, plain.try_parse_int(participant)]:
            bot_flags[dialog_id].append(is_bot)
            texts[dialog_id] += [] if text is None else [text]
    return [
        (dialog_texts, max(bot_flags[dialog_id]))
        for dialog_id, dialog_texts in texts.items()
        if len(dialog_texts) > 5
    ]


def summarize_dialogs(dialogs):
    if not dialogs:
        return 0, 0, 0, None, None, None, None
    mean = statistics.fmean
    bot_flags = [has_bot for _, has_bot in dialogs]
    punctuation_ratios = [
        mean("," in text or "." in text for text in texts) for texts, _ in dialogs
    ]
    has_variance = len(set(bot_flags)) > 1 and len(set(punctuation_ratios)) > 1
    return (
        *(len(bot_flags), sum(bot_flags), bot_flags.count(0)),
        *(
            mean(agg(list(map(len, texts))) for texts, _ in dialogs)
            for agg in (sum, mean, len)
        ),
        statistics.correlation(punctuation_ratios, bot_flags) if has_variance else None,
    )


def test_summaries_from_bundles(spark, data, tmp_path):
    dialogs_by_scope = {
        path: get_long_dialogs(tables)
        for path, tables in plain.read_valid_bundles(data).items()
    }
    dialogs_by_scope["all"] = [
        dialog for dialogs in dialogs_by_scope.values() for dialog in dialogs
    ]
    expected = [
        (scope, *summarize_dialogs(dialogs))
        for scope, dialogs in dialogs_by_scope.items()
    ]
    assert_same_rows(
        analysis.bundle_corpus_summary(spark, data, str(tmp_path)), expected
    )
    assert_same_rows(
        ParquetTableStore(spark, str(tmp_path)).read("summaries"), expected
    )
