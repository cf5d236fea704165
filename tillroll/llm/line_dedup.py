"""Removing repeated and nearly repeated lines across a corpus, with built-in functions only.

1. Every distinct line gets a MinHash signature over all its character shingles, cut into bands.
2. The most frequent line of a band's bucket is its *leader*, and each member is compared with it.
3. Only a *stray*, a member that does not link with the leader, is compared with the leader's other
   members, through the few shingles in which each differs from the leader. No bucket is capped.
4. Union-find joins the verified links, and the first line of each component stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_union,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    encode,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillroll.llm import corpus
from tillroll.llm.components import map_to_roots, union_find
from tillroll.llm.expressions import bind
from tillroll.llm.staging import stage, stage_sparse, with_group_aggregates

# Shingles per exploded row, which share one look-up of their line's running minima.
STRIDE = 8
# Members of one leader that a task compares with that leader's strays.
TASK_MEMBERS = 128
# The largest buckets, as one line in SCOUT_EVERY shows them, are kept from meeting in one task.
SAMPLE_EVERY = 32
MAX_HEAVY_BUCKETS = 100_000

_POSITION_COLUMNS = ("doc_id", "row_key", "line_no")
_LINE_KEY_COLUMNS = ("hash", "check")
_SENTINEL = -(2**63)


@dataclass(frozen=True)
class LineSimilarity:
    """Lines link if their sets of ``chars``-character shingles have a Jaccard index of ``percent``.

    A pair of similarity s is compared with probability 1 - (1 - s ** rows) ** bands: by default
    98.5% on the threshold, 99.7% at 0.85 and 99.98% at 0.9, for lines of any length.
    """

    chars: int = 8
    percent: int = 80
    bands: int = 8
    rows: int = 4

    def __post_init__(self) -> None:
        if min(self.chars, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError("sizes must be positive and percent between 1 and 100")
        if self.bands * self.rows > 64:
            raise ValueError("a signature has at most 64 entries")

    def allows(self, difference: Column, sizes: Column) -> Column:
        """Whether two sets with that symmetric difference and that sum of sizes link."""
        scaled = difference.cast("long") * (100 + self.percent)
        return scaled <= sizes.cast("long") * (100 - self.percent)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Per row: ``doc_id``, the remaining ``text``, ``n_lines`` and the ``removed_lines``' numbers.

    Lines end at a line feed and count from 0. Of each component of equal or linked lines, the first
    by id and line number stays. A line shorter than a shingle links only with its equals, and lines
    of any length are compared whole.

    Lines without a word, null and empty texts, and rows without id stay as they are. Rows that
    agree in id and text count as one and get equal results; other ties of id are broken by a hash
    of the text. No rows give no rows, and other columns are ignored.
    """
    text = col("row.text")
    line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    return _mark_duplicate_lines(docs.select("doc_id", "text"), similarity).select(
        "doc_id",
        _remaining_text().alias("text"),
        coalesce(line_feeds + 1, lit(0)).cast("long").alias("n_lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """The documents with all their columns and the text that ``dedup_lines`` leaves.

    A document that loses all its words goes.
    """
    # Generated rather than projected, so that the filter doesn't build the text a second time.
    rebuilt = _mark_duplicate_lines(docs, similarity).withColumn(
        "text", explode(array(_remaining_text()))
    )
    staying = rebuilt.filter(
        col("removed_lines").isNull() | col("text").rlike(corpus.WORD_PATTERN)
    )
    return staying.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def _mark_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """The keyed rows with their ascending ``removed_lines``, null if there are none."""
    lines = _explode_lines(docs)
    signed = stage(_compute_minhash_bands(lines, similarity))
    members = stage_sparse(_bucket_members(signed))
    suspects = stage(_find_candidate_lines(lines, signed, members))
    compared = stage_sparse(_compare_with_leaders(members, suspects, similarity))
    removed = stage_sparse(
        _find_lines_to_remove(suspects, union_find(_build_edges(compared, similarity)))
    )
    return corpus.wrap_with_row_key(docs).join(
        removed.hint("shuffle_hash"), ["doc_id", "row_key"], "left"
    )


def _find_candidate_lines(
    lines: DataFrame, signed: DataFrame, members: DataFrame
) -> DataFrame:
    """The places of each ``node`` that repeats or shares a bucket, and the latter's ``line``."""
    sharing = members.select(
        inline(array("leader", "member")), lit(True).alias("shares")
    )
    repeated = signed.filter("copies > 1").select(
        *_LINE_KEY_COLUMNS, lit(False).alias("shares")
    )
    wanted = (
        sharing.union(repeated)
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(bool_or("shares").alias("shares"))
    )
    found = lines.join(
        stage_sparse(wanted).hint("shuffle_hash"), list(_LINE_KEY_COLUMNS)
    )
    line = when(col("shares"), col("line")).alias("line")
    return found.select(
        *_POSITION_COLUMNS, struct(*_LINE_KEY_COLUMNS).alias("node"), line
    )


def _find_lines_to_remove(suspects: DataFrame, roots: DataFrame) -> DataFrame:
    """Per document, the lines that aren't their component's first."""
    places = stage_sparse(map_to_roots(suspects.drop("line"), "node", roots))
    firsts = places.groupBy("node.hash", "node.check").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first")
    )
    later = places.join(firsts.select("first.*"), list(_POSITION_COLUMNS), "left_anti")
    numbers = sort_array(collect_list("line_no")).alias("removed_lines")
    return later.groupBy("doc_id", "row_key").agg(numbers)


def _remaining_text() -> Column:
    def rebuild(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(staying, lambda number: lines[number]), "\n")

    untouched = when(col("removed_lines").isNull(), col("row.text"))
    return untouched.otherwise(bind(split("row.text", "\n"), rebuild))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Each line with a word: its place, its text, and two hashes that together identify it."""
    rows = docs.select(corpus.doc_id(), corpus.row_key(), "text").filter(
        "doc_id IS NOT NULL"
    )
    lines = rows.select(
        "doc_id", "row_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    worded = lines.filter(ltrim("line", lit(" \t\x0b\f\r")) != "")
    return worded.withColumns({"hash": xxhash64("line"), "check": F.hash("line")})


def _encode_utf32(line: Column) -> Column:
    """Four bytes per character, so that cutting a shingle doesn't walk from the line's start."""
    return encode(line, "UTF-32")


def _last_shingle_start(wide: Column, similarity: LineSimilarity) -> Column:
    return greatest(length(wide) - 4 * similarity.chars + 1, lit(1))


def _compute_minhash_bands(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Each distinct line's identity, number of ``copies`` and ``bands``.

    Every entry of the signature is the minimum of its own hash function over all shingles, so a
    differing shingle spoils no more bands in a short line than its share. The minima are taken
    where the copies met, without a shuffle.
    """
    distinct = lines.groupBy(*_LINE_KEY_COLUMNS).agg(
        count("*").alias("copies"), any_value("line").alias("line")
    )
    keys = (*_LINE_KEY_COLUMNS, "copies")
    last = _last_shingle_start(col("wide"), similarity)
    starts = explode(sequence(lit(1), last, lit(4 * STRIDE)))
    widened = distinct.select(*keys, _encode_utf32(col("line")).alias("wide"))
    strides = widened.select("*", last.alias("last"), starts.alias("at"))
    shingles = (
        f"substring(wide, least(at + {4 * n}, last), {4 * similarity.chars})"
        for n in range(STRIDE)
    )
    hashes = (f"xxhash64({shingle}) AS h{n}" for n, shingle in enumerate(shingles))
    rehashes = (f"xxhash64(h{n}) AS g{n}" for n in range(STRIDE))
    hashed = strides.selectExpr(*keys, *hashes).selectExpr("*", *rehashes)
    entries = [f"entry{number}" for number in range(similarity.bands * similarity.rows)]

    def minimum(number: int) -> Column:
        # Each entry pairs other bits of the two hashes, which is far cheaper than hashing anew.
        turn, shift = divmod(number, 32)
        mixed = (
            f"(h{n} << {shift}) ^ (g{n} << {31 - shift + turn})" for n in range(STRIDE)
        )
        return expr(f"min(least({', '.join(mixed)}))").alias(entries[number])

    minima = hashed.groupBy(*keys).agg(*map(minimum, range(len(entries))))
    bands = (
        xxhash64(lit(band), *entries[band :: similarity.bands])
        for band in range(similarity.bands)
    )
    # Generated rather than projected, so that this compiles to a method of its own.
    signature = struct(*keys, struct(*bands).alias("bands"))
    return minima.select(inline(array(signature)))


def _filter_shared_buckets(signed: DataFrame) -> DataFrame:
    """A row per line and ``band``, without most of the buckets that hold a single text.

    Heavy buckets pass unexamined. Which ones count as heavy changes the work, never the result.
    """

    def banded(lines: DataFrame) -> DataFrame:
        return lines.select(
            *_LINE_KEY_COLUMNS, "copies", explode(array("bands.*")).alias("band")
        )

    scouts = (
        banded(signed.filter(col("hash") % SAMPLE_EVERY == 0)).groupBy("band").count()
    )
    largest = scouts.filter("count > 2").orderBy(desc("count")).limit(MAX_HEAVY_BUCKETS)
    heavy = broadcast(stage(largest.select("band")))
    mixed = count("*").over(Window.partitionBy("band")) > 1
    light = banded(signed).join(heavy, "band", "left_anti").withColumn("mixed", mixed)
    return (
        banded(signed)
        .join(heavy, "band", "left_semi")
        .union(light.filter("mixed").drop("mixed"))
    )


def _bucket_members(signed: DataFrame) -> DataFrame:
    """Each distinct pair of a bucket's ``leader`` and another ``member`` of that bucket."""
    # Shuffled, so that the few tasks which store these rows don't have to examine every bucket.
    shared = _filter_shared_buckets(signed).repartition("hash")
    member = struct(*_LINE_KEY_COLUMNS).alias("member")
    members = stage_sparse(
        shared.select("band", (-col("copies")).alias("rarity"), member)
    )
    standing = struct("rarity", "member")
    led = with_group_aggregates(members, "band", F.min(standing).alias("lead"))
    led = led.filter(standing != col("lead"))
    return led.select(
        col("lead.member").alias("leader"), "lead.rarity", "member"
    ).distinct()


def _hash_shingles(line: Column, similarity: LineSimilarity) -> Column:
    """All of a line's shingles, each as a 64-bit hash."""

    def hashes(wide: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(wide, similarity), lit(4))
        width = lit(4 * similarity.chars)
        return transform(starts, lambda start: xxhash64(substring(wide, start, width)))

    return bind(_encode_utf32(line), hashes)


def _compare_with_leaders(
    members: DataFrame, suspects: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Add each member's ``size``, the shingles ``lacking`` and ``added`` to it, and ``linked``."""
    texts = stage_sparse(
        suspects.filter("line IS NOT NULL").select("node", "line").distinct()
    )
    paired = members.join(texts.toDF("leader", "leader_line"), "leader")
    paired = paired.join(texts.toDF("member", "member_line"), "member")

    # One pass lists the member's set, a mark that no shingle equals, and what only the leader has.
    names = ("leader_line", "member_line")
    shingled = paired.withColumns(
        {name: _hash_shingles(col(name), similarity) for name in names}
    )
    marked = array_union(array_append("member_line", lit(_SENTINEL)), "leader_line")
    listed = shingled.withColumn("both", marked).withColumn(
        "mark", array_position("both", _SENTINEL)
    )
    compared = listed.select(
        *members.columns,
        (col("mark") - 1).alias("size"),
        F.slice("both", col("mark") + 1, size("both")).alias("lacking"),
        array_except("member_line", "leader_line").alias("added"),
    )
    lacking = size("lacking")
    added = size("added")
    linked = similarity.allows(lacking + added, 2 * col("size") + lacking - added)
    return compared.withColumn("linked", linked)


def _build_edges(compared: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """The links with leaders, and those of strays that could still join two components.

    Two lines that link with one leader, their *home*, are connected already. Two members differ
    from each other exactly as their differences from the leader do.
    """
    linked = compared.filter("linked")
    homes = linked.groupBy("member").agg(
        F.min(struct("rarity", "leader")).alias("home")
    )
    n_tasks = ceil(count("*") / TASK_MEMBERS).alias("n_tasks")
    grouped = with_group_aggregates(
        compared, "leader", bool_and("linked").alias("settled"), n_tasks
    )
    rest = stage_sparse(grouped.filter("NOT settled").join(homes, "member", "left"))
    line = struct("member", "home", "size", "lacking", "added", "linked")
    tasks = explode(sequence(lit(0), col("n_tasks") - 1)).alias("task")
    strays = rest.filter("NOT linked").select("leader", tasks, line.alias("a"))
    task = pmod("member.hash", "n_tasks").alias("task")
    others = rest.select("leader", task, line.alias("b"))

    a, b = col("a"), col("b")

    def at_least(part: str) -> Column:
        return F.abs(size(a[part]) - size(b[part]))

    def exactly(part: str) -> Column:
        return (
            size(a[part]) + size(b[part]) - 2 * size(array_intersect(a[part], b[part]))
        )

    # Ever dearer tests. Added shingles are seldom shared, so they rule out most of what is left.
    sizes = a["size"] + b["size"]
    is_link = (
        when(~b.linked & (a.member >= b.member), False)
        .when(a.home == b.home, False)
        .when(~similarity.allows(at_least("added") + at_least("lacking"), sizes), False)
        .when(~similarity.allows(exactly("added") + at_least("lacking"), sizes), False)
        .otherwise(similarity.allows(exactly("added") + exactly("lacking"), sizes))
    )
    found = strays.join(others.hint("shuffle_hash"), ["leader", "task"]).filter(is_link)
    return (
        linked.select("leader", "member")
        .union(found.select(a.member, b.member))
        .toDF("a", "b")
    )
