"""Removing lines that repeat across documents, small edits included.

Equal lines are found by hash. The edits that two lines may differ by grow with their
length, one for every 20 characters, up to ``edits``. Such lines are found by a
segment join: of edits + 1 segments of the shorter line, one is untouched in the other,
with as many edits before it as there are segments before it. Segments are therefore
cut at fixed distances from the nearer end of the line, and the other line is probed at the few places
where they can have moved. Most segments are shared by a few lines, which are all compared at once.
Under the others, lines are first compared with a few that share segments with most others; then all
lines that are still not linked. There, pairs whose
lengths or letters differ too much are left out within the join, where letters are also
compared before and behind several cuts: copies of one text that were edited in different
places differ on both sides of a cut between them. An edit distance decides on the
others, for lines that are still not linked within the join as well, so that only links
leave it. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored
from subscriberlens.operators.components import connected_components

EDITS, MIN_CHARS, CHARS_PER_EDIT = 4, 32, 20
#: Shorter lines go where at least so many documents share them.
SHORT_LINE_DOCUMENTS = 10
#: Parts of a line between the cuts at which letters are compared before an edit distance is taken.
PARTS = 16
#: Under a key with at most so many lines, each is compared with each.
FEW_SHARERS = 8
#: Lines under one key that all others are compared with first.
DELEGATES = 8
#: Lines from one of these lengths up to the next have segments of one size.
LENGTHS = (40, 60, 80, 120, 180, 270, 400)


def text_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Lines without outer spaces: doc_id, at (place in the text), line, line_id, and long (at least ``min_chars`` characters).

    Short lines without a letter are left out: they are blank, or brackets and rules that give a text its form.
    """
    lines = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("at", "line"))
    return lines.withColumn("line", F.trim("line")).withColumns(
        {"long": F.char_length("line") >= min_chars, "line_id": F.xxhash64("line")}).where(
        F.col("long") | F.col("line").rlike(r"\p{L}"))


def _allowed(length: Column, edits: int) -> Column:
    """The edits by which a line of the given length may differ from a longer one."""
    return F.least(F.lit(edits), F.greatest(F.lit(1), F.floor(length / CHARS_PER_EDIT))).cast("int")


def _places(edits: int) -> Column:
    """The numbers of the segments, each with the distances by which it can have moved."""
    return F.array(*[F.struct(F.lit(number).alias("number"), F.lit(moved).alias("moved")) for number in range(edits + 1)
                     for room in [edits - number if number > edits // 2 else number] for moved in range(-room, room + 1)])


def segment_keys(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Keys of the segments of each line: key, line_id, own (a segment of the line itself, not a place to probe).

    Two lines within the edits that the shorter one allows share a key that is the shorter one's own. A line
    little longer than the least length of its segment size is also probed for segments of the size below.
    """
    lengths = [min_chars, *(x for x in LENGTHS if x > min_chars)]
    length, low, below = F.char_length("line"), F.lit(min_chars), F.lit(None).cast("int")
    for before, least in zip(lengths, lengths[1:]):
        low, below = F.when(length >= least, least).otherwise(low), F.when(length >= least, before).otherwise(below)
    sized = (lines.select("line_id", "line", length.alias("length"), low.alias("_low"), below.alias("_below"))
             .select("line_id", "line", "length", "_low", F.explode(F.when(
                 F.col("length") < F.col("_low") + _allowed(F.col("_below"), edits), F.array("_low", "_below"))
                 .otherwise(F.array("_low"))).alias("low"))
             .withColumn("allowed", _allowed(F.col("low"), edits))
             .withColumn("size", F.floor(F.col("low") / (F.col("allowed") + 1)).cast("int")))
    places = F.when(F.col("allowed") == edits, _places(edits))
    for fewer in range(1, edits):
        places = places.when(F.col("allowed") == fewer, _places(fewer))
    start = F.when(F.col("number") > F.floor(F.col("allowed") / 2), F.col("length") - F.col("size") * (
        F.col("allowed") + 1 - F.col("number"))).otherwise(F.col("size") * F.col("number"))
    segment = F.substring(F.col("line"), (start + 1 + F.col("moved")).cast("int"), F.col("size"))
    return (sized.select("*", F.inline(places))
            .select(F.xxhash64("low", "number", segment).alias("key"), "line_id",
                    ((F.col("low") == F.col("_low")) & (F.col("moved") == 0)).alias("own")))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The keys that two or more lines share and one owns: key, line_id, own, and sharers (about how many lines)."""
    under = Window.partitionBy("key")
    return (keys.withColumns({"sharers": F.count("*").over(under), "_owned": F.max("own").over(under),
                              "_low": F.min("line_id").over(under), "_high": F.max("line_id").over(under)})
            .where("_owned and _low != _high").groupBy("key", "line_id")
            .agg(F.max("own").alias("own"), F.max("sharers").alias("sharers")))


def _odd_letters(text: Column) -> Column:
    """32 bits, one for each group of characters that occurs an odd number of times."""
    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 32)))


def with_cuts(lines: DataFrame, edits: int) -> DataFrame:
    """Lines once for each band of length where a line within the edits can be: line_id, line, length, allowed (edits), band, home and cuts.

    ``home`` marks the band of the line itself. cut_1, cut_2 and so on hold the odd letters before a cut and, in
    the upper half, those behind it. The cuts follow from the band, so they are the same for all lines that
    meet. Behind a cut, letters are taken from the end of the line, up to the least length in the band.
    """
    length = F.char_length("line")
    bands = F.array_distinct(F.array(*[F.floor((length + moved) / (2 * edits)) for moved in (-edits, edits)]))
    least = F.greatest(F.col("band") * (2 * edits) - edits, F.lit(0)).cast("int")
    places = [F.floor(F.col("_least") * at / PARTS).cast("int") for at in range(PARTS + 1)]
    odd = {f"_{side}_{at}": _odd_letters(F.substring(F.col("line"), places[at] + 1 + moved, places[at + 1] - places[at]))
           for side, moved in (("head", F.lit(0)), ("tail", length - F.col("_least"))) for at in range(PARTS)}
    parts = (lines.select("line_id", "line", length.alias("length"), F.explode(bands).alias("band"))
             .withColumn("_least", least).withColumns(odd))
    return parts.select("line_id", "line", "length", _allowed(F.col("length"), edits).alias("allowed"), "band", (F.floor(length / (2 * edits)) == F.col("band")).alias("home"), *[
        reduce(Column.bitwiseXOR, [F.col(f"_head_{part}") for part in range(at)]).bitwiseXOR(F.call_function(
            "shiftleft", reduce(Column.bitwiseXOR, [F.col(f"_tail_{part}") for part in range(at, PARTS)]), F.lit(32)))
        .alias(f"cut_{at}") for at in range(1, PARTS)])


def _may_match() -> Column:
    """Whether two lines of a band, ``one`` and ``other``, can lie within the edits that the shorter one allows.

    An edit adds a character, takes one away or does both, and can move another one across a cut. So it
    changes at most two bits of each cut.
    """
    apart = F.abs(F.col("one.length") - F.col("other.length"))
    allowed = F.least("one.allowed", "other.allowed")
    middle_first = sorted(range(1, PARTS), key=lambda at: abs(2 * at - PARTS))
    return reduce(Column.__and__, [F.bit_count(F.col(f"one.cut_{at}").bitwiseXOR(F.col(f"other.cut_{at}"))) <= 2 * allowed
                                   for at in middle_first], apart <= allowed)


def _match(one: str, other: str, edits: int) -> Column:
    """Whether two lines are within the edits that the shorter one allows."""
    # A distance beyond the edits comes as -1. Without its sign bit that is a large number, so one comparison does.
    distance = F.levenshtein(one, other, edits).bitwiseAND((1 << 31) - 1)
    return distance <= _allowed(F.least(F.char_length(one), F.char_length(other)), edits)


def confirmed(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The pairs a, b whose lines are within the edits that the shorter one allows."""
    return (pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b")), "b")
            .where(_match("line_a", "line_b", edits)).select("a", "b"))


def pairs_of_few(keys: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """All pairs a < b of lines under one key whose lengths allow a match; for keys that few lines share."""
    length = F.char_length("line")
    sized = keys.join(texts.select("line_id", length.alias("length"), _allowed(length, edits).alias("allowed")), "line_id")
    one, other = sized.alias("one"), sized.alias("other")
    return (one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.line_id") < F.col("other.line_id"))
                     & (F.col("one.own") | F.col("other.own"))
                     & (F.abs(F.col("one.length") - F.col("other.length")) <= F.least("one.allowed", "other.allowed")))
            .select(F.col("one.line_id").alias("a"), F.col("other.line_id").alias("b")).distinct())


def links_across(keys: DataFrame, cuts: DataFrame, edits: int) -> DataFrame:
    """Pairs a < b of lines under one key that belong to different roots and are within the allowed edits.

    ``keys`` has key, line_id, own and root. Lines under a key meet by bands of length, so many
    lines around one common passage are not all held against each other.
    """
    one, other = keys.where("own").join(cuts, "line_id").alias("one"), keys.join(cuts.where("home"), "line_id").alias("other")
    apart = (F.col("one.root") != F.col("other.root")) & (
        (F.col("one.line_id") < F.col("other.line_id")) | ~F.col("other.own"))
    return (one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.band") == F.col("other.band"))
                     & apart & _may_match() & _match("one.line", "other.line", edits))
            .select(F.least("one.line_id", "other.line_id").alias("a"), F.greatest("one.line_id", "other.line_id").alias("b"))
            .distinct())


def pairs_with_delegates(keys: DataFrame, cuts: DataFrame, edits: int) -> DataFrame:
    """Pairs a, b of each line and up to DELEGATES others under each of its keys that may match.

    The delegates are those that share keys with most lines. In a group of edited copies they
    link nearly all of it, at a cost that grows with the group and not with its square.
    """
    popularity = keys.groupBy("line_id").agg(F.sum("sharers").alias("popularity"))
    chosen = (keys.join(popularity, "line_id").groupBy("key", F.pmod("line_id", F.lit(DELEGATES)).alias("seat"))
              .agg(F.max(F.struct("popularity", "line_id"))["line_id"].alias("line_id")))
    cuts = cuts.drop("line")
    delegates = chosen.select("key", "line_id").join(cuts.where("home"), "line_id")
    return (keys.join(cuts, "line_id").alias("one").join(delegates.alias("other"), (F.col("one.key") == F.col("other.key")) & (
                F.col("one.band") == F.col("other.band")) & (F.col("one.line_id") != F.col("other.line_id")) & _may_match())
            .select(F.least("one.line_id", "other.line_id").alias("a"), F.greatest("one.line_id", "other.line_id").alias("b"))
            .distinct())


def similar_lines(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Links a, b between ids of different lines; they join the same lines as all pairs within the allowed edits do."""
    texts = stored(lines.select("line_id", "line").distinct(), "line-texts")
    keys = stored(shared_keys(segment_keys(texts, edits, min_chars)), "line-keys")
    texts = stored(texts.join(keys.select("line_id").distinct(), "line_id", "left_semi"), "line-texts")
    few, many = keys.where(F.col("sharers") <= FEW_SHARERS), keys.where(F.col("sharers") > FEW_SHARERS)
    links = stored(confirmed(pairs_of_few(few, texts, edits), texts, edits), "line-links")
    cuts = stored(with_cuts(texts.join(many.select("line_id").distinct(), "line_id", "left_semi"), edits), "line-cuts")
    links = links.unionByName(stored(confirmed(pairs_with_delegates(many, cuts, edits), texts, edits), "line-links"))
    rooted = (many.join(connected_components(links), F.col("line_id") == F.col("node"), "left").drop("node")
              .withColumn("root", F.coalesce("root", "line_id")))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    across = links_across(rooted.join(mixed, "key", "left_semi"), cuts, edits)
    return links.unionByName(stored(across, "line-links"))


def deduplicate_lines(documents: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS,
                      short_line_documents: int = SHORT_LINE_DOCUMENTS) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and a column ``n_removed``.

    Of all lines that are linked by small edits, the one in the document with the
    smallest id, and there the first, stays. Lines shorter than ``min_chars`` are only
    compared for equality, and go if ``short_line_documents`` documents share them. Null texts stay null, and rows without an id are neither changed
    nor compared. Rows that share an id each keep the lines that the id keeps.
    """
    lines = text_lines(documents, min_chars)
    classes = connected_components(similar_lines(lines.where("long"), edits, min_chars)).select(F.col("node").alias("line_id"), "root")
    placed = stored(lines.select("doc_id", "at", "line_id", "long").join(classes, "line_id", "left").select(
        "doc_id", "at", "line_id", "long", F.coalesce("root", "line_id").alias("root")), "placed-lines")
    repeated = (placed.groupBy("root", "long", "doc_id").agg(F.min("at").alias("at"), F.count("*").alias("n"))
                .groupBy("root", "long").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.sum("n").alias("n"),
                                             F.count("*").alias("documents"))
                .where(F.when(F.col("long"), F.col("n") > 1).otherwise(F.col("documents") >= short_line_documents))
                .select("root", "first"))
    removed = (placed.join(repeated, "root").where(F.struct("doc_id", "at") != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set(F.xxhash64("at", "line_id")).alias("places")))
    of_doc, places = removed["doc_id"], removed["places"]
    split = F.split(documents["text"].cast("string"), "\n")
    kept = F.filter(split, lambda line, at: ~F.array_contains(places, F.xxhash64(at, F.xxhash64(F.trim(line)))))
    columns = [F.when(places.isNull(), documents["text"]).otherwise(F.array_join(kept, "\n")).alias("text")
               if name == "text" else documents[name] for name in documents.columns if name != "n_removed"]
    return documents.join(removed, documents["doc_id"] == of_doc, "left").select(
        *columns, F.when(places.isNull(), 0).otherwise(F.size(split) - F.size(kept)).alias("n_removed"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines; a document that had words and has none left goes."""
    return (deduplicate_lines(documents).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
            .select(documents.columns))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, text without repeated lines, and the number of lines removed, for every document of the folder."""
    return deduplicate_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
