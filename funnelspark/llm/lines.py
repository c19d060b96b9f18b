"""Removal of passages of several lines that occur elsewhere in the corpus.

A text is cut into lines, which end at a line break or at a sentence's end.  A rolling hash over the hashes
of every two neighbouring lines chooses the chunks: of two neighbouring hashes the smaller one marks a
chunk.  Marks depend on three lines at most, so they shift with a passage, and documents that share three
lines share a mark in them.  Repeated chunks that lie alike in two documents form a run, which can reach
one line beyond its chunks at either end.  A run stays where it comes first and is removed elsewhere, after
its bytes have been compared.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir

LINE_ENDS = ["\n", ". ", "! ", "? "]
LINE_END = r"((?<=\n)|(?<=[.!?] ))(?!\z)"
MARK = "\x1e"
ROW = ["row_id", "row_hash"]


def with_row_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.withColumns({"row_id": F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)), "row_hash": F.xxhash64(text)})


def cut(text: Column) -> Column:
    """The lines of a text, which joined together are the text.

    Splitting at a mark put after each line takes a fraction of the time that the pattern takes, which
    is left for texts that hold the mark themselves.
    """
    marked = text
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, LINE_END, -1)).otherwise(
        F.split(F.rtrim(marked, F.lit(MARK)), MARK, -1))


def joined(first: str, lines: str) -> str:
    """SQL for the text of some lines of ``cut``, read one by one, as slice() copies the whole array first."""
    return f"array_join(transform(sequence({first}, {first} + {lines} - 1), i -> get(cut, i)), '')"


def chunks(lines: DataFrame) -> DataFrame:
    """The marked chunks of texts given as line ``hashes``: first line ``n``, rolling ``hash`` and the lines around."""
    rolling = "transform(hashes, (h, i) -> IF(i < size(hashes) - 1, xxhash64(h, get(hashes, i + 1)), NULL))"
    return (lines
            .withColumn("rolling", F.expr(rolling))
            # the outer form, as Spark would push a test for empty arrays below the array expressions
            # and compute them anew for every element
            .select(*ROW, F.explode_outer(F.expr("""filter(transform(rolling, (r, i) -> IF(
                r <= get(rolling, i + 1) OR r < get(rolling, i - 1) OR size(rolling) = 2 AND i = 0,
                struct(r AS hash, i AS n, get(hashes, i - 1) AS before, get(hashes, i + 2) AS after), NULL)),
                c -> c IS NOT NULL)""")).alias("c"))
            .where("c IS NOT NULL").select(*ROW, "c.*"))


def repeated_runs(lines: DataFrame) -> DataFrame:
    """For each document and each earlier place that it repeats lines of: ``runs`` of ``lines`` lines from ``n`` on,
    which stand there from ``first_n`` on.
    """
    found = chunks(lines)
    times = found.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    shared = found.join(times, "hash").checkpoint()
    first = shared.groupBy("hash").agg(F.min(F.struct(*ROW, "n", "before", "after")).alias("first"))
    again = shared.join(first, "hash").where("row_id <> first.row_id OR row_hash <> first.row_hash OR n >= first.n + 2")
    reach = F.expr("""struct(n - first.n AS shift, n - IF(before = first.before, 1, 0) AS n,
        n + 2 + IF(after = first.after, 1, 0) AS end)""")
    return (again.groupBy(*ROW, F.col("first.row_id").alias("first_id"), F.col("first.row_hash").alias("first_hash"))
            .agg(F.sort_array(F.collect_set(reach)).alias("w"))
            .withColumn("starts", F.expr("filter(w, (x, i) -> i = 0 OR get(w, i - 1).shift <> x.shift OR get(w, i - 1).end < x.n)"))
            .withColumn("ends", F.expr("filter(w, (x, i) -> i = size(w) - 1 OR get(w, i + 1).shift <> x.shift OR get(w, i + 1).n > x.end)"))
            .select(*ROW, "first_id", "first_hash", F.arrays_zip("starts", "ends").alias("r"))
            .select(*ROW, "first_id", "first_hash", F.expr("""transform(r, x -> struct(
                x.starts.n - x.starts.shift AS first_n, x.starts.n AS n, x.ends.end - x.starts.n AS lines))""").alias("runs")))


def remove_repeated_passages(docs: DataFrame, min_chars: int = 80, text: str = "text") -> DataFrame:
    """``docs`` without the runs of three or more lines and ``min_chars`` characters that stand elsewhere before.

    The first place is the one with the smallest doc_id (a null comes as -1), then the first in the
    text.  A run of only two lines goes if they are a chunk, as two in three are.  A run that repeats
    several earlier places in turn is judged place by place, so text that only says one short line over and
    over stays.  ``removed_chars`` is added or replaced; all
    rows and other columns stay.  Rows that repeat both doc_id and text are one document and keep the same
    lines.  A null text stays null.
    """
    checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c != "removed_chars"]
    plain = with_row_key(docs.select("doc_id", F.col(text).alias("text")), "doc_id", "text")
    hashes = plain.withColumn("cut", cut(F.col("text"))).select(*ROW, F.expr("transform(cut, x -> xxhash64(x))").alias("hashes"))
    runs = repeated_runs(hashes.checkpoint()).checkpoint()

    whole = with_row_key(docs.select(F.struct(*names).alias("row")), "row.doc_id", f"row.{text}")
    source = runs.select(F.col("row_id").alias("again_id"), F.col("row_hash").alias("again_hash"),
                         F.col("first_id").alias("row_id"), F.col("first_hash").alias("row_hash"), "runs")
    # the whole row goes through the condition, so both joins need the same columns and Spark shuffles the texts once
    bodies = (whole.join(source, ROW)
              .withColumn("cut", cut(F.expr(f"filter(array(row), r -> size(runs) > 0)[0].`{text}`")))
              # where a text repeats itself without a gap, what is repeated has to be long enough
              .withColumn("own", F.expr("again_id = row_id AND again_hash = row_hash"))
              .select(F.col("again_id").alias("row_id"), F.col("again_hash").alias("row_hash"), F.expr(f"""transform(
                  filter(runs, r -> length({joined("r.first_n", "IF(own, least(r.lines, r.n - r.first_n), r.lines)")}) >= {min_chars}),
                  r -> struct(r.n AS n, r.lines AS lines, {joined("r.first_n", "r.lines")} AS body))""").alias("found")))
    # no test for empty arrays here, as Spark would push it down and cut the text anew for each run
    again = bodies.groupBy(*ROW).agg(F.flatten(F.collect_list("found")).alias("again"))

    marked = (whole.join(again, ROW, "left")
              .withColumn("cut", F.when(F.col("again").isNotNull(), cut(F.col("row")[text])))
              .withColumn("same", F.expr(f"filter(again, a -> {joined('a.n', 'a.lines')} = a.body)")))
    kept = F.expr("""array_join(transform(array_except(sequence(0, size(cut) - 1),
        flatten(transform(same, a -> sequence(a.n, a.n + a.lines - 1)))), i -> get(cut, i)), '')""")
    result = marked.select("row", F.when(F.size("same") > 0, kept).otherwise(F.col("row")[text]).alias("kept"))
    return result.select(
        *(F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in names),
        (F.length(F.col("row")[text]) - F.length("kept")).cast("long").alias("removed_chars"))
