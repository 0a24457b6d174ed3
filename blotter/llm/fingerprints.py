"""Document fingerprints that estimate how much two texts of any length share.

A text is the set of its word shingles. Its fingerprint retains every shingle
hash below a fixed fraction of all hashes, so it grows with the text. Texts that
share a shingle either both retain it or both drop it: what two fingerprints have
in common estimates what the texts do, even if one text is a thousand times
longer, and the fingerprint of a whole collection is the union of its texts'.

Everything is an expression on columns, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a shingle.
WORDS = 5
#: Share of all hashes that fingerprints retain.
FRACTION = 1 / 8
#: Documents that are put in order together, and how many such groups there may be.
ROWS_PER_BUCKET, MOST_BUCKETS = 1000, 1 << 15

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _retained(hashes: Column, fraction: float) -> Column:
    """Hashes below the fraction, in order; the least one if there are none, so that short texts keep one too."""
    below = F.filter(hashes, lambda h: h < F.lit(min(int((2 * fraction - 1) * 2**63), 2**63 - 1)))
    least = F.when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(hashes)
    return F.when(F.size(below) > 0, F.array_sort(F.array_distinct(below))).otherwise(least)


def add_fingerprint(texts: DataFrame, text: str, name: str, fraction: float = FRACTION) -> DataFrame:
    """Add a column of that name with the fingerprint (array of long) of a text column.

    Shingles are WORDS lower-cased words in a row; a text of fewer words is one
    shingle as a whole. A NULL text and one without words get an empty
    fingerprint. A column of the same name is replaced.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _WHITE_SPACE), "")
    following = [f"get({name}, i + {k})" for k in range(1, WORDS)]
    shingles = F.expr(f"slice(transform({name}, (w, i) -> xxhash64(w, {', '.join(following)})), 1, greatest(size({name}) - {WORDS - 1}, 1))")
    return texts.withColumn(name, words).withColumn(name, shingles).withColumn(name, _retained(F.col(name), fraction))


def merged(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of two texts together, of the same fraction as theirs."""
    return _retained(F.array_union(one, other), fraction)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share (0 to 1) of all shingles of two texts that both have; 1 if neither has any."""
    both = F.size(F.array_intersect(one, other))
    return F.coalesce(both / F.nullif(F.size(one) + F.size(other) - both, F.lit(0)), F.lit(1.0))


def containment(one: Column, other: Column) -> Column:
    """Estimated share (0 to 1) of the shingles of one that other has too; 1 if one has none."""
    return F.coalesce(F.size(F.array_intersect(one, other)) / F.nullif(F.size(one), F.lit(0)), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """The hashes in hexadecimal digits, 16 each."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add next to every row: the columns (a struct) of the row that follows by descending key.

    After the last row comes the first. Rows of equal keys follow each other by
    the columns, and rows without a key (long) come last. Quantiles of the key
    deal rows into buckets of even size, and the first row of each bucket also goes
    to the end of the bucket before it, so no task sees more than its buckets.
    """
    number = rows.count()
    buckets = min(max(number // ROWS_PER_BUCKET, 1), MOST_BUCKETS)
    shares = F.array(*(F.lit(k / buckets) for k in range(1, buckets))) if buckets > 1 else None
    edges = {rows.agg(F.max(key)).first()[0]}
    if shares is not None:
        edges |= set(rows.agg(F.percentile_approx(key, shares, 8 * buckets)).first()[0] or [])
    # Each edge is the highest key of its bucket.
    edges = sorted(edges - {None})
    highest = "array({})".format(", ".join(f"{x}L" for x in edges)) if edges else "cast(array() AS array<long>)"
    steps = ", ".join(str(1 << k) for k in reversed(range(len(edges).bit_length())))
    below = f"aggregate(array({steps or 0}), 0, (s, k) -> IF(get({highest}, s + k - 1) < `{key}`, s + k, s))"
    own = F.expr(below)
    lent = F.array_contains(F.expr(highest), F.col(key))
    places = F.when(lent, F.array(F.struct(own.alias("bucket"), F.lit(False).alias("lent")), F.struct(((own + 1) % max(len(edges), 1)).alias("bucket"), F.lit(True).alias("lent"))))
    places = places.otherwise(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("lent"))))
    placed = rows.select(F.explode(places).alias("_place"), *rows.columns).select("_place.*", *rows.columns)
    order = Window.partitionBy("bucket").orderBy("lent", F.desc_nulls_last(key), *columns)
    own_columns = F.struct(*columns)
    # Only a table without any key has no row to lend.
    following = F.coalesce(F.lead(own_columns).over(order), F.first(own_columns).over(order))
    return placed.select(*rows.columns, "lent", following.alias("next")).where(~F.col("lent")).drop("lent")


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of documents (doc_id, text) and of texts whose second half comes from the next document.

    Returns doc_id, n_chars, edited (the text), fingerprint, edited_fingerprint
    and next_fingerprint. The next document is that with the next smaller doc_id,
    after the last the first. Its beginning takes the place of the last half of
    the characters, or all of it if it is shorter. A NULL text counts as empty,
    and other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(add_fingerprint(texts, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    edited = F.expr("concat(left(text, n_chars - n_chars div 2), left(next.text, int(n_chars div 2)))")
    rows = rows.withColumn("n_chars", F.length("text")).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
        F.col("next.fingerprint").alias("next_fingerprint"),
    )
    return add_fingerprint(rows, "edited", "edited_fingerprint")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited copy and to the next document."""
    found = compare_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
    own, edited, following = (F.col(c) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(own).alias("fingerprint"),
        as_text(edited).alias("edited_fingerprint"), likeness(own, edited).alias("near_edited"),
        likeness(own, following).alias("near_next"), containment(own, edited).alias("within_edited"),
        containment(own, following).alias("within_next"),
    )
