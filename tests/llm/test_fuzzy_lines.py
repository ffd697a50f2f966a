"""Tests for fuzzy line deduplication against a brute-force, all-pairs edit similarity comparison."""

import random
from itertools import combinations, product

import pytest
import regex
from pyspark.sql.functions import col, count_distinct

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
    reference_components,
    vocabulary,
)
from towerlake.llm import frames, fuzzy_lines
from towerlake.operators import skew
from towerlake.sources import scratch


def split_words(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def brute_force_dedup_lines(
    texts: list[str | None], percent: int = 80
) -> dict[int, str | None]:
    first_seen = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if words := split_words(line):
                first_seen.setdefault(words, (doc_id, line_no))

    def is_similar(left: tuple, right: tuple) -> bool:
        max_edits = (100 - percent) * max(len(left), len(right)) // 100
        # Each word missing from the other line costs an edit. This bound skips the slow edit distance for most pairs.
        lower_bound = max(len(set(left) - set(right)), len(set(right) - set(left)))
        return lower_bound <= max_edits and edit_distance(left, right) <= max_edits

    edges = (
        (first_seen[left], first_seen[right])
        for left, right in combinations(first_seen, 2)
        if is_similar(left, right)
    )
    representatives = set(reference_components(first_seen.values(), edges).values())

    def remove_duplicate_lines(doc_id: int, text: str) -> str:
        lines = enumerate(text.split("\n"))
        return "\n".join(
            line
            for line_no, line in lines
            if (doc_id, line_no) in representatives or not split_words(line)
        )

    return {
        doc_id: text and remove_duplicate_lines(doc_id, text)
        for doc_id, text in enumerate(texts)
    }


def make_adversarial_corpus() -> list[str | None]:
    """Generate near-duplicate lines, a very frequent line, and two clusters with reordered words that share buckets."""
    rng = random.Random(3)
    templates = [random_text(rng, n_words) for n_words in (6, 12, 30, 60, 60)]
    templates.append(" ".join(reversed(templates[-1].split())))
    lines = [
        replace_random_words(rng, template, rng.choice([0, 1, 1, 2, 3]))
        for template in templates
        for _ in range(45)
    ]
    lines += ["Accept all cookies", "ACCEPT, all cookies!", "", "* * *"] * 30 + [
        random_text(rng, 9) for _ in range(100)
    ]
    rng.shuffle(lines)
    huge_line = " ".join(vocabulary(9_000, seed=5))
    return (
        ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
        + EDGE_CASE_TEXTS
        + [huge_line, f"{huge_line}."]
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_adversarial_corpus()
    docs = documents(spark, texts)
    expected = brute_force_dedup_lines(texts)
    deduplicated_df = fuzzy_lines.dedup_lines(docs)

    def count_distinct_lines(corpus) -> int:
        return len(
            {split_words(line) for text in corpus for line in (text or "").split("\n")}
        )

    assert count_distinct_lines(expected.values()) < count_distinct_lines(texts) - 40
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc_id(deduplicated_df, "text") == expected


def test_lines_match_at_edit_threshold_but_not_above(spark):
    texts, expected = [], {}
    for length, edit_type, extra_edits in product(
        (5, 9, 10, 24, 50, 300), ("replace", "delete", "insert"), (0, 1)
    ):
        words = [f"w{len(texts)}n{i}" for i in range(length)]
        edit_positions = range(1, length, 3)[: length // 5 + extra_edits]
        # Make the edited words the longest so that the edits break the highest-ranked word pairs.
        original, edited = (
            [word + suffix * (i in edit_positions) for i, word in enumerate(words)]
            for suffix in ("before", "after")
        )
        shorter = [word for i, word in enumerate(words) if i not in edit_positions]
        texts += map(
            " ".join,
            {
                "replace": (original, edited),
                "delete": (original, shorter),
                "insert": (shorter, original),
            }[edit_type],
        )
        if not extra_edits:
            expected[len(texts) - 1] = 0
    assert (
        collect_by_doc_id(
            fuzzy_lines.repeated_lines(documents(spark, texts)), "line_no"
        )
        == expected
    )


@pytest.mark.parametrize(("percent", "crowded_from"), [(80, 1), (80, 1_000), (50, 8)])
def test_hot_and_sparse_buckets_match_brute_force(
    spark, monkeypatch, percent, crowded_from
):
    monkeypatch.setattr(fuzzy_lines, "_PROBE_EVERY", 1)
    monkeypatch.setattr(fuzzy_lines, "_CROWDED_FROM", crowded_from)
    rng = random.Random(15)
    small_vocabulary = vocabulary(3 if percent == 80 else 12)
    texts = [
        " ".join(rng.choices(small_vocabulary, k=rng.randint(1, 12)))
        for _ in range(200)
    ]
    deduplicated_df = fuzzy_lines.dedup_lines(
        documents(spark, texts), fuzzy_lines.LineSimilarity(percent)
    )
    assert collect_by_doc_id(deduplicated_df, "text") == brute_force_dedup_lines(
        texts, percent
    )


def test_rejects_similarity_threshold_below_minimum():
    with pytest.raises(ValueError, match="from 50 to 100"):
        fuzzy_lines.LineSimilarity(49)


def test_handles_extreme_ids_duplicate_rows_and_emptied_documents_without_python_udfs(
    spark, monkeypatch, capsys
):
    original_spill = scratch.spill
    monkeypatch.setattr(
        scratch, "spill", lambda df, path: df.explain() or original_spill(df, path)
    )
    texts = [
        "Head\nbody one\nhead",
        "Head\nbody one\nhead",
        "head!\n\nBody one",
        "new\r\nhead\r\n",
        "head",
        None,
        " ",
    ]
    docs = documents(spark, texts, [-(2**63), -(2**63), 5, 2**63 - 1, None, 6, 7])

    result_df = frames.materialise(
        fuzzy_lines.remove_lines(
            docs, fuzzy_lines.repeated_lines(docs), drop_emptied=True
        )
    )

    assert collect_by_doc_id(result_df, "text") == {
        -(2**63): "Head\nbody one",
        2**63 - 1: "new\r\n",
        None: "head",
        6: None,
        7: " ",
    }
    assert result_df.count() == 6
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_very_long_lines_are_compared_without_truncation(spark):
    rng = random.Random(14)
    huge_line = " ".join(rng.choices("abcdefg", k=300_000))
    long_line = " ".join(rng.choices("tuvwxyz", k=2_000))
    shifted = long_line[600:]
    shuffled = " ".join(rng.sample(long_line.split(), 2_000))
    docs = documents(
        spark, [huge_line, f"{huge_line[20:]} a", long_line, shifted, shuffled]
    )
    assert collect_by_doc_id(fuzzy_lines.repeated_lines(docs), "line_no") == {
        1: 0,
        3: 0,
    }


def count_bucket_members(spark, texts: list[str]) -> int:
    lines_df = frames.materialise(
        fuzzy_lines._fingerprint_lines(documents(spark, texts))
    ).withColumn("node", col("line_id"))
    return fuzzy_lines._assign_candidate_buckets(
        lines_df, fuzzy_lines.LineSimilarity()
    ).count()


def test_boilerplate_adds_no_candidates_and_near_duplicates_are_bucketed_once(spark):
    boilerplate = "notwithstanding aforementioned contractual obligations regarding confidentiality"
    unrelated = [
        " ".join([boilerplate, *(f"w{line_no}n{i}" for i in range(30))])
        for line_no in range(100)
    ]
    original = " ".join(f"word{i}" for i in range(60))
    assert (
        count_bucket_members(
            spark, [*unrelated, *(f"{original} end{line_no}" for line_no in range(100))]
        )
        == 99
    )


def test_sampled_frequencies_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_SAMPLE_EVERY", 3)
    monkeypatch.setattr(fuzzy_lines, "_COMMON_FROM", 4)
    rng = random.Random(16)
    small_vocabulary = vocabulary(8)
    word_runs = [
        [
            word
            for word in rng.sample(small_vocabulary, 3)
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(200)
    ]
    texts = list(map(" ".join, word_runs))
    assert collect_by_doc_id(
        fuzzy_lines.dedup_lines(documents(spark, texts)), "text"
    ) == brute_force_dedup_lines(texts)


def test_exact_duplicates_are_joined_once_above_broadcast_threshold(
    spark, monkeypatch, capsys
):
    original_spill = scratch.spill
    monkeypatch.setattr(
        scratch, "spill", lambda df, path: df.explain() or original_spill(df, path)
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    line = random_text(random.Random(17), 30)

    duplicates_df = fuzzy_lines.repeated_lines(
        documents(spark, [line, line, f"{line} more"])
    )

    assert collect_by_doc_id(duplicates_df, "line_no") == {1: 0, 2: 0}
    # One join produces the distinct lines and the other their exact duplicates.
    assert len(regex.findall(r"Join \[content#", capsys.readouterr().out)) == 2


def test_small_phrase_batches_do_not_change_result_or_spark_conf(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_PHRASES_PER_PACK", 16)
    monkeypatch.setattr(fuzzy_lines, "_PHRASES_PER_TASK", 2_000)
    monkeypatch.setattr(fuzzy_lines, "_ARRAYS_PER_TASK", 8)
    texts = make_adversarial_corpus()
    original_conf = spark.conf.getAll
    assert collect_by_doc_id(
        fuzzy_lines.dedup_lines(documents(spark, texts)), "text"
    ) == brute_force_dedup_lines(texts)
    assert spark.conf.getAll == original_conf


def test_phrases_are_aggregated_and_sorted_once(spark, monkeypatch, capsys):
    original_spill = scratch.spill
    monkeypatch.setattr(
        scratch, "spill", lambda df, path: df.explain() or original_spill(df, path)
    )
    line = random_text(random.Random(18), 30)

    assert count_bucket_members(spark, [line, f"{line} more"]) == 1

    plans = capsys.readouterr().out
    assert set(regex.findall(r"collect_list\((\w*)", plans)) == {"entry"}
    assert "Sort [phrase" not in plans


def test_coarse_frequency_bins_and_small_chunks_do_not_change_result(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_FREQUENCIES", (2, 7))
    monkeypatch.setattr(fuzzy_lines, "_PIECE_WORDS", (1, 3))
    texts = make_adversarial_corpus()
    assert collect_by_doc_id(
        fuzzy_lines.dedup_lines(documents(spark, texts)), "text"
    ) == brute_force_dedup_lines(texts)


def test_short_lines_remain_distinct_despite_word_code_collisions(spark):
    texts = [f"word{i}" for i in range(6_000)]
    lines_df = fuzzy_lines._fingerprint_lines(documents(spark, texts))
    n_codes, n_contents = lines_df.agg(
        count_distinct("codes"), count_distinct("content")
    ).first()
    assert n_codes < n_contents == len(texts)
