"""Fuzzy line deduplication by an exact edit similarity join, in DataFrame functions only.

Candidates are generated by prefix filtering. An edit changes at most four of a line's four-word shingles. So if a line
has k more shingles than its allowed edits can change, it shares k with every similar line, and the k - 1 that are most
frequent in the corpus can be dropped. Boilerplate and chance matches therefore produce few candidates at any corpus
size. The most frequent line with a shingle in its prefix is that shingle's pivot. All shingles with the same pivot form
one bucket, so near-duplicates are paired about once regardless of how many shingles they share.

Exact duplicates are removed first. Within a bucket, each line is compared with the pivot and, if that does not match,
with its neighbours by length. Only lines still outside the bucket's largest component are then compared with the rest.
Length and word bitmap filters prune most pairs before their edit distance is computed. The resulting clusters are the
same as those of an all-pairs comparison over the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from towerlake.llm import frames
from towerlake.llm.components import (
    connected_components,
    find_unresolved_members,
    with_component,
)
from towerlake.llm.frames import broadcast_if_small, materialise
from towerlake.sources import scratch

_BITMAP_COLUMNS = [f"bitmap_{index}" for index in range(8)]
_SIGNATURE_COLUMNS = ["node", "n_words", "losable_bits", *_BITMAP_COLUMNS]
# A bucket is skewed if it has this many lines in a 1-in-16 sample. This affects execution only, not the results.
_CROWDED_FROM = 4
_PROBE_EVERY = 16
# Shingles are sorted in this many sequential passes, so that only one pass's shuffle is on disk at a time.
_PARTS = 2
# Shingles are shuffled in arrays, which is much cheaper than one row each. Target sizes per array and per task:
_PHRASES_PER_PACK = 2**16
_PHRASES_PER_TASK = 2**21
_ARRAYS_PER_TASK = 2**17
# Writing the lines uncompressed and in small row groups bounds the number of words that each task reads.
_BALANCED_SCAN_SETTINGS = {
    "spark.sql.parquet.compression.codec": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 4 * 2**20,
}
# A shingle that occurs this often in a 1-in-64 sample of lines is a hot key, too frequent to count in one task.
_COMMON_FROM = 32
_SAMPLE_EVERY = 64
# Other shingle frequencies are rounded up to these steps. They only set the ordering; any ordering gives exact results.
_FREQUENCIES = (2, 3, 4, 5, 6, 8, 12, 16, 32, 64, 128, 256, 1024, 4096)
# Each word is encoded as one of 2^20 characters: a UTF-16 surrogate pair whose payload bits come from the word's hash.
_CHAR_BYTES = 4
_CHAR_PREFIX_BITS = 0xD800DC00
_CHAR_PAYLOAD_MASK = 0x03FF03FF
_LINE_ID_BITS = 56
_MAX_LINES_PER_DOCUMENT = 2**31
_PIECE_WORDS = (10, 50, 250)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold for treating two lines as near-duplicates.

    ``percent`` is the minimum edit similarity: 1 - (word-level edit distance / word count of the longer line).
    It must be at least 50, since less similar lines are not guaranteed to share a bigram.
    """

    percent: int = 80

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError(f"percent must be from 50 to 100, not {self.percent}")

    @property
    def phrase_words(self) -> int:
        """Shingle size in words, small enough that the allowed edits cannot change all of a line's shingles."""
        return 4 if self.percent >= 75 else 2

    def allowed_edits(self, n_words: Column) -> Column:
        return floor(n_words.cast("long") * (100 - self.percent) / 100).cast("int")

    def can_vary(self, n_words: Column) -> Column:
        """Return whether a line of ``n_words`` words can match a different line, including one that is a word longer."""
        return self.allowed_edits(n_words + 1) > 0


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from ``text``, keeping all documents and columns."""
    return remove_lines(docs, repeated_lines(docs, similarity))


@frames.keeping_only_result
def repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for all but the first occurrence in each cluster of similar lines.

    Text is split on line feeds. Lines are compared by their lower-cased words, which are runs of letters, marks and
    digits. The first occurrence is the one with the smallest ``doc_id``, then ``line_no``. Lines without words are
    never duplicates, and a duplicated input row does not make its own lines duplicates. Long lines are not truncated.
    Other columns are ignored, and null texts and empty tables produce no lines.
    """
    lines, exact_duplicates = _split_exact_duplicates(docs, similarity)
    near_duplicates = _find_duplicate_positions(
        lines, _cluster_similar_lines(lines, similarity)
    )
    return exact_duplicates.union(near_duplicates).select(
        *_decode_position(col("place"))
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, drop_emptied: bool = False
) -> DataFrame:
    """Remove the given ``lines`` (``doc_id``, ``line_no``) from ``text``. Other texts, including nulls, are unchanged.

    With ``drop_emptied``, also drop documents that the removal leaves with only whitespace.
    """
    removals = _group_lines_by_document(lines)
    all_lines = split(docs["text"], "\n")

    def rebuild_text(doc_lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), F.size(doc_lines) - 1), removals["line_nos"]
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    is_unchanged = removals["line_nos"].isNull()
    # Passing the lines through a one-element array splits the text once rather than once per line.
    text = when(is_unchanged, docs["text"]).otherwise(
        transform(array(all_lines), rebuild_text)[0]
    )
    joined = docs.join(removals, docs["doc_id"] == removals["doc_id"], "left")
    if not drop_emptied:
        return joined.select(frames.qualified_columns(docs, text=text))
    filtered_text = explode(
        F.filter(array(text), lambda x: is_unchanged | x.rlike(r"\S"))
    )
    return joined.select(frames.qualified_columns(docs, text=filtered_text))


def _encode_position() -> Column:
    """Build a single numeric sort key that orders occurrences by ``doc_id``, then ``line_no``."""
    return (
        col("doc_id").cast("decimal(19,0)") * _MAX_LINES_PER_DOCUMENT + col("line_no")
    ).cast("decimal(29,0)")


def _explode_lines() -> Column:
    return posexplode(split("text", "\n")).alias("line_no", "line")


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect ``line_nos`` per ``doc_id`` for joining onto the documents."""
    return broadcast_if_small(
        materialise(
            lines.groupBy("doc_id").agg(collect_set("line_no").alias("line_nos"))
        )
    )


def _decode_position(position: Column) -> list[Column]:
    line_no = pmod(position, lit(_MAX_LINES_PER_DOCUMENT))
    doc_id = call_function("div", position - line_no, lit(_MAX_LINES_PER_DOCUMENT))
    return [doc_id.alias("doc_id"), line_no.cast("int").alias("line_no")]


def _extract_words(line_col: str) -> Column:
    # With the character classes nested in this order, most characters match on the first check.
    return regexp_extract_all(lower(line_col), lit(r"[a-z[\p{L}[\p{M}\p{N}]]]+"), 0)


def _fingerprint_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each line's ``line_id``, position (``place``), ``content`` hash, ``n_words`` and word ``codes``.

    The similarity join would link lines with equal codes anyway, so only lines too short for it are hashed by their
    actual words.
    """

    def encode_word(word: Column) -> Column:
        return F.hex(
            xxhash64(word).bitwiseAND(_CHAR_PAYLOAD_MASK).bitwiseOR(_CHAR_PREFIX_BITS)
        )

    codes = unhex(concat_ws("", transform(_extract_words("line"), encode_word)))
    n_words = (octet_length("codes") / _CHAR_BYTES).cast("int")
    content_hash = when(similarity.can_vary(n_words), xxhash64("codes")).otherwise(
        xxhash64(_extract_words("line"))
    )
    lines = frames.select_texts(docs).select("doc_id", _explode_lines())
    return lines.select(
        _encode_position().alias("place"), "line", codes.alias("codes")
    ).select(
        monotonically_increasing_id().alias("line_id"),
        "place",
        content_hash.alias("content"),
        n_words.alias("n_words"),
        "codes",
    )


def _split_exact_duplicates(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines with their ``node`` and first ``place``, and the ``place`` of each exact duplicate.

    Both are materialised so that the deduplication join runs once rather than on every use.
    """
    dedup_keys = ["content", "n_words"]
    with scratch.temporary_folder(docs.sparkSession, "occurrences") as folder:
        occurrences = materialise(
            _fingerprint_lines(docs, similarity), folder=folder
        ).filter(col("n_words") > 0)
        line_counts = occurrences.groupBy(*dedup_keys).agg(
            F.min("place").alias("first_place"),
            F.min("line_id").alias("deputy"),
            count("*").alias("uses"),
        )
        duplicate_groups = broadcast_if_small(
            materialise(line_counts.filter(col("uses") > 1), folder=folder)
        )
        duplicates = occurrences.join(duplicate_groups, dedup_keys).filter(
            col("place") != col("first_place")
        )

        is_representative = col("line_id") == coalesce("deputy", "line_id")
        # Frequent lines get the smallest node IDs so that they become pivots, as other lines tend to be edits of them.
        priority = shiftleft(floor(log2(coalesce("uses", lit(1)))), _LINE_ID_BITS)
        node = (col("line_id") - priority).alias("node")
        position = coalesce("first_place", "place").alias("place")
        representatives = occurrences.join(duplicate_groups, dedup_keys, "left").filter(
            is_representative
        )
        lines = representatives.select("line_id", node, position, "n_words", "codes")
        return materialise(lines, _BALANCED_SCAN_SETTINGS), materialise(
            duplicates.select("place")
        )


def _slice_codes(codes: Column | str, start: Column, n_words: int) -> Column:
    """Return the codes of ``n_words`` words, beginning at the zero-based word index ``start``."""
    return substring(codes, start * _CHAR_BYTES + 1, n_words * _CHAR_BYTES)


def _assign_compact_ids(lines: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the lines with a compact ID (``number``), the bit width of that ID and the total shingle count."""
    partition_id = shiftright("line_id", 33)
    row_index = col("line_id").bitwiseAND(2**33 - 1)
    sizes = lines.agg(
        F.max(partition_id) + 1, F.max(row_index) + 1, F.sum(col("n_words") + 1)
    ).first()
    n_partitions, max_rows, n_shingles = (size or 1 for size in sizes)
    return (
        lines.withColumn("number", partition_id * max_rows + row_index),
        (n_partitions * max_rows).bit_length(),
        n_shingles,
    )


def _materialise_shingle_arrays(df: DataFrame, n_shingles: int) -> DataFrame:
    """Materialise ``df`` with enough shuffle partitions to hold ``n_shingles`` in arrays, which cannot spill."""
    current_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.shuffle.partitions": max(
            current_partitions, n_shingles // _PHRASES_PER_TASK + 1
        ),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _ARRAYS_PER_TASK,
        "parquet.enable.dictionary": "false",
    }
    return materialise(df, settings)


def _hash_shingles(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each shingle's hash (``phrase``) and line ``number``. Padding gives a line ``n_words`` + 1 shingles."""
    width = similarity.phrase_words
    padding = lit(bytes(_CHAR_BYTES * width // 2))
    padded = lines.withColumn("padded", concat(padding, "codes", padding))
    starts = padded.withColumn("start", explode(sequence(lit(0), "n_words")))
    return starts.select(
        xxhash64(_slice_codes("padded", col("start"), width)).alias("phrase"), "number"
    )


def _find_repeated_shingles(
    lines: DataFrame, bits: int, total: int, similarity: LineSimilarity
) -> DataFrame:
    """Return the line ``number`` and ordering key (``kind``) for each occurrence of a repeated shingle.

    Each occurrence is packed as a truncated hash followed by the ``bits``-bit line number, then sorted in batches.
    A shingle's ordering key is its frequency followed by its first line. Hot shingles are spread over batches with
    negative IDs and get an estimated key instead, which is sufficient because it is the same for every line.
    Collisions between shingle hashes or ordering keys only add candidates.
    """
    sample = _hash_shingles(
        lines.filter(pmod(F.hash("line_id"), lit(_SAMPLE_EVERY)) == 0), similarity
    )
    sample_count = least(count("*"), lit(2**15 - 1))
    first_line_hash = xxhash64(F.min("number"))
    estimate = shiftright(
        shiftleft(sample_count, 48) + shiftrightunsigned(first_line_hash, 16), bits
    )
    estimates = sample.groupBy("phrase").agg(
        when(sample_count >= _COMMON_FROM, estimate).alias("estimate")
    )
    hot_shingles = broadcast_if_small(materialise(estimates.dropna()))
    shingles = _hash_shingles(lines, similarity)

    n_batches = total // _PARTS // _PHRASES_PER_PACK + 1
    by_shingle = shiftrightunsigned("phrase", 64 - bits) % n_batches
    by_line = -1 - col("number") % n_batches
    batch_id = when(isnull("estimate"), by_shingle).otherwise(by_line).alias("pack")
    entry = (shiftleft(coalesce("estimate", "phrase"), bits) + col("number")).alias(
        "entry"
    )

    def run_pass(pass_index: int) -> DataFrame:
        subset = shingles.filter(pmod("phrase", lit(_PARTS)) == pass_index).join(
            hot_shingles, "phrase", "left"
        )
        # Select the entries first so that they use codegen. Inside ``collect_list`` they would be interpreted.
        batches = (
            subset.select(batch_id, entry)
            .groupBy("pack")
            .agg(sort_array(collect_list("entry")).alias("entries"))
        )
        return _materialise_shingle_arrays(
            _extract_repeated_runs(batches, bits), total // _PARTS
        )

    return reduce(lambda acc, df: acc.union(df), map(run_pass, range(_PARTS)))


def _extract_repeated_runs(batches: DataFrame, bits: int) -> DataFrame:
    """Return ``number`` and ``kind`` for the hot or repeated shingles in each batch's sorted ``entries``.

    A shingle's entries are contiguous and start with its first line, so a few lookaheads give its frequency.
    """

    def is_same_shingle(offset: int) -> Column:
        return shiftright(get("entries", col("at") + offset), bits).eqNullSafe(shingle)

    def extract_compact_id(entry_col: str) -> Column:
        return col(entry_col).bitwiseAND(2**bits - 1)

    shingle = shiftright("first", bits)
    is_hot = col("pack") < 0
    frequency = coalesce(
        *(when(~is_same_shingle(step), step) for step in _FREQUENCIES),
        F.size("entries"),
    )
    rank = least(col("frequency").cast("long"), lit(2 ** (62 - bits) - 1))
    order_key = when(is_hot, shingle + 2**62).otherwise(
        shiftleft(rank, bits) + extract_compact_id("first")
    )

    run_starts = batches.select("*", posexplode("entries").alias("at", "first")).filter(
        (is_hot | is_same_shingle(1)) & ~is_same_shingle(-1)
    )
    candidate_entry = explode(F.slice("entries", col("at") + 1, col("frequency")))
    entries = run_starts.withColumn("frequency", frequency).withColumn(
        "entry", candidate_entry
    )
    run_entries = entries.filter(shiftright("entry", bits) == shingle)
    return run_entries.select(
        extract_compact_id("entry").alias("number"), order_key.alias("kind")
    )


def _assign_candidate_buckets(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return (``bucket``, ``node``) assignments, excluding each bucket's pivot, whose node is the bucket ID.

    Similar lines share more shingles than the prefix filter drops from either, so both prefixes contain their rarest
    shared ordering key. A longer line allows more edits, but its extra words are insertions, which each change one
    shingle fewer, so a line's own length determines the bound.
    """
    lines, bits, total = _assign_compact_ids(
        lines.filter(similarity.can_vary(col("n_words")))
    )
    repeated = _find_repeated_shingles(lines, bits, total, similarity).repartition(
        "number"
    )
    suffix_length = col("n_words") - similarity.allowed_edits(
        similarity.phrase_words * col("n_words")
    )
    suffix_lengths = lines.select("number", "node", suffix_length.alias("spare")).hint(
        "shuffle_hash"
    )
    key_counts = (
        repeated.groupBy("number", "kind").count().join(suffix_lengths, "number")
    )
    window = (
        Window.partitionBy("number")
        .orderBy(desc("kind"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rarest = key_counts.withColumn("so_far", F.sum("count").over(window)).filter(
        col("so_far") > col("spare")
    )
    prefixes = _materialise_shingle_arrays(rarest.select("node", "kind"), total)
    pivots = prefixes.groupBy("kind").agg(
        when(count("*") > 1, F.min("node")).alias("bucket")
    )
    assignments = prefixes.join(
        broadcast_if_small(materialise(pivots.dropna())), "kind"
    ).filter(col("node") != col("bucket"))
    return materialise(assignments.select("bucket", "node").distinct())


def _cluster_similar_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the connected components of the similarity graph over the distinct ``lines``."""
    assignments = _assign_candidate_buckets(lines, similarity)
    sample_counts = (
        assignments.filter(pmod(F.hash("node"), lit(_PROBE_EVERY)) == 0)
        .groupBy("bucket")
        .count()
    )
    n_salts = ceil(sqrt(col("count") * _PROBE_EVERY) / 2).alias("tiles")
    skewed_buckets = broadcast_if_small(
        materialise(
            sample_counts.filter(col("count") >= _CROWDED_FROM).select(
                "bucket", n_salts
            )
        )
    )

    members = assignments.union(
        assignments.select("bucket", col("bucket").alias("node")).distinct()
    )
    candidates = lines.select("node", "n_words", "codes").join(
        broadcast_if_small(materialise(members.select("node").distinct())), "node"
    )
    encoded = materialise(_encode_words_as_chars(materialise(candidates), similarity))
    salted = _salt_skewed_buckets(
        members.join(encoded, "node"),
        skewed_buckets,
        everywhere=col("node") == col("bucket"),
    )
    components = connected_components(
        materialise(_link_pivots_and_neighbours(salted, similarity))
    )

    unresolved = find_unresolved_members(
        with_component(assignments, broadcast_if_small(components))
    ).select("bucket", "node", "component", "stray")
    edges = _link_unmatched_members(
        materialise(unresolved.join(encoded, "node")), skewed_buckets, similarity
    )
    return connected_components(components.union(edges))


def _salt_skewed_buckets(
    members: DataFrame, skewed_buckets: DataFrame, everywhere: Column
) -> DataFrame:
    """Spread skewed buckets over tasks with a salt (``tile``), replicating rows matching ``everywhere`` to all salts."""
    n_salts = coalesce("tiles", lit(1))
    salts = when(everywhere, sequence(lit(0), n_salts - 1)).otherwise(
        array(pmod(xxhash64("node"), n_salts))
    )
    return (
        members.join(skewed_buckets, "bucket", "left")
        .withColumn("tile", explode(salts))
        .drop("tiles")
    )


def _link_pivots_and_neighbours(
    members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Link each member to its pivot if similar, otherwise to whichever of its two neighbours by length are similar."""
    is_non_pivot = col("node") != col("bucket")
    window = Window.partitionBy("bucket", "tile").orderBy(
        is_non_pivot, "n_words", "letters"
    )
    line = struct(*_SIGNATURE_COLUMNS, "letters")
    candidate_cols = {
        "pivot": first(line).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "shorter": lag(when(is_non_pivot, line)).over(window),
        "longer": lead(line).over(window),
    }
    pivot, shorter, longer = (
        _link_if_similar(col(name).getField, similarity) for name in candidate_cols
    )
    matches = coalesce(pivot, flatten(array_compact(array(shorter, longer))))
    return (
        members.withColumns(candidate_cols)
        .filter(is_non_pivot)
        .select("node", explode(matches).alias("other"))
    )


def _link_unmatched_members(
    members: DataFrame, skewed_buckets: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Link each unmatched (``stray``) member to every similar member of another component in its bucket."""

    def other_col(name: str) -> Column:
        return col(f"other_{name}")

    join_keys = ["bucket", "tile"]
    unmatched = _salt_skewed_buckets(
        members.filter("stray"), skewed_buckets, everywhere=lit(True)
    )
    others = unmatched.withColumnsRenamed(
        {name: f"other_{name}" for name in unmatched.columns if name not in join_keys}
    )
    pairs = _salt_skewed_buckets(members, skewed_buckets, everywhere=lit(False)).join(
        broadcast_if_small(materialise(others)), join_keys
    )
    is_cross_component = col("component") != other_col("component")
    is_canonical_pair = ~col("stray") | (col("node") < other_col("node"))
    candidates = pairs.filter(
        is_cross_component & is_canonical_pair & _may_be_similar(other_col, similarity)
    )
    return candidates.select(
        "node", explode(_link_if_similar(other_col, similarity)).alias("other")
    )


def _link_if_similar(
    other_col: Callable[[str], Column], similarity: LineSimilarity
) -> Column:
    """Return an array holding the other line's node if that line exists and is similar, otherwise null."""
    matched_node = when(_are_similar(other_col, similarity), array(other_col("node")))
    return when(
        other_col("node").isNotNull() & _may_be_similar(other_col, similarity),
        matched_node,
    )


def _find_duplicate_positions(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return the position (``place``) of every line except the earliest in each component."""
    roots = components.select(col("component").alias("node"), "component").distinct()
    positions = materialise(
        lines.join(components.union(roots), "node").select("component", "place")
    )
    first_positions = broadcast_if_small(
        materialise(
            positions.groupBy("component").agg(F.min("place").alias("first_place"))
        )
    )
    return (
        positions.join(first_positions, "component")
        .filter(col("place") != col("first_place"))
        .select("place")
    )


def _may_be_similar(
    other_col: Callable[[str], Column], similarity: LineSimilarity
) -> Column:
    """Prefilter a pair of lines by length and word bitmap, with no false negatives.

    Each bit set in only one line's bitmap costs an edit, as does each word by which that line is shorter.
    ``other_col`` looks up the other line's columns by name.
    """
    max_words = greatest("n_words", other_col("n_words"))

    def passes_bitmap_filter(
        left: Callable[[str], Column], right: Callable[[str], Column]
    ) -> Column:
        missing_bits = sum(
            bit_count(left(name).bitwiseAND(bitwise_not(right(name))))
            for name in _BITMAP_COLUMNS
        )
        return missing_bits <= least(
            left("losable_bits"),
            similarity.allowed_edits(max_words) - (max_words - left("n_words")),
        )

    close_in_length = F.abs(
        col("n_words") - other_col("n_words")
    ) <= similarity.allowed_edits(max_words)
    return (
        close_in_length
        & passes_bitmap_filter(col, other_col)
        & passes_bitmap_filter(other_col, col)
    )


def _are_similar(
    other_col: Callable[[str], Column], similarity: LineSimilarity
) -> Column:
    """Return whether two lines are within the allowed edit distance.

    Edit distance takes quadratic time, so long lines are first compared chunk by chunk for a cheap upper bound.
    """

    def chunk_distance(left: Column, right: Column) -> Column:
        distance = coalesce(levenshtein(left, right), length(left), length(right))
        return when(left == right, 0).otherwise(distance)

    def matches_by_chunks(chunk_size: int) -> Column:
        chunks = (
            regexp_extract_all(encoded, lit(f".{{1,{chunk_size}}}"), 0)
            for encoded in encoded_pair
        )
        upper_bound = aggregate(
            zip_with(*chunks, chunk_distance), lit(0), lambda total, x: total + x
        )
        return (max_words > 4 * chunk_size) & (upper_bound <= max_edits)

    encoded_pair = (col("letters"), other_col("letters"))
    max_words = greatest("n_words", other_col("n_words"))
    max_edits = similarity.allowed_edits(max_words)
    full_line_match = call_function("levenshtein", *encoded_pair, max_edits) >= 0
    return reduce(or_, [*map(matches_by_chunks, _PIECE_WORDS), full_line_match])


def _encode_words_as_chars(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's signature columns and its encoded text (``letters``).

    Each word is encoded as one of 2^20 characters, so that ``levenshtein`` computes a word-level distance.
    ``losable_bits`` is the number of bitmap bits that the allowed edits can clear, which is low when words repeat.
    """
    word_indices = sequence(lit(0), col("n_words") - 1)
    max_edits = similarity.allowed_edits(col("n_words"))

    def hash_to_bit(codes: Column | str, index: Column) -> Column:
        return F.hash(_slice_codes(codes, index, 1)).bitwiseAND(
            64 * len(_BITMAP_COLUMNS) - 1
        )

    def get_sorted_bits(codes: Column) -> Column:
        return sort_array(transform(word_indices, lambda i: hash_to_bit(codes, i)))

    def build_bitmap(index: int) -> Column:
        return bit_or(
            call_function(
                "shiftleft", (shiftright("bit", 6) == index).cast("long"), col("bit")
            )
        )

    def clear_bit(acc: Column, word_count: Column) -> Column:
        remaining_edits = acc["edits"] - word_count
        return struct(
            remaining_edits.alias("edits"),
            (acc["bits"] + (remaining_edits >= 0).cast("int")).alias("bits"),
        )

    bits = lines.withColumn("at", explode(word_indices)).select(
        "node", hash_to_bit("codes", col("at")).alias("bit")
    )
    bitmaps = bits.groupBy("node").agg(
        *(build_bitmap(index).alias(name) for index, name in enumerate(_BITMAP_COLUMNS))
    )
    # Most lines set so many bits that enough of them must map to a single word, so per-bit counting can be skipped.
    is_repetitive = (
        2 * sum(map(bit_count, _BITMAP_COLUMNS)) - col("n_words") < max_edits
    )
    run_ends = F.filter(
        sequence(lit(1), "n_words"),
        lambda i: ~get("bits", i).eqNullSafe(get("bits", i - 1)),
    )
    words_per_bit = transform(
        "ends", lambda end, i: end - coalesce(get("ends", i - 1), lit(0))
    )
    initial_state = struct(max_edits.alias("edits"), lit(0).alias("bits"))
    # Passing the codes through a one-element array copies them out of the row once rather than once per word.
    sorted_word_bits = transform(array("codes"), get_sorted_bits)[0]
    runs = lines.join(bitmaps, "node").withColumn(
        "bits", when(is_repetitive, sorted_word_bits)
    )
    return runs.withColumn("ends", when(is_repetitive, run_ends)).select(
        "node",
        "n_words",
        coalesce(
            aggregate(sort_array(words_per_bit), initial_state, clear_bit)["bits"],
            max_edits,
        ).alias("losable_bits"),
        *_BITMAP_COLUMNS,
        decode("codes", "UTF-16BE").alias("letters"),
    )
