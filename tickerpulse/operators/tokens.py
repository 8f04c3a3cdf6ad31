"""Word tokens and text normalisation: tokenize, drop stop words, lemmatise, rejoin.

A text is normalised inside its own row, with its tokens as an array that is looked up
in the word tables, so texts aren't shuffled. Where tokens are wanted as rows, they are
exploded and matched against broadcast word tables inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import text as tx
from tickerpulse.operators.dims import lemma_table, look_up_words, row_bound, small_side, word_list


def tokenize(df: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    """One row per word token: ``keys + [field, pos, token]``, pos counting from 1.

    ``fields`` maps an output field label to a text column. Tokens are the maximal
    matches of letters and digits, in order, repeats kept; null or empty text gives none.
    """
    parts = [F.struct(F.lit(label).alias("field"), tx.extract_all(F.col(col), tx.WORD_TOKEN).alias("toks"))
             for label, col in fields.items()]
    per_field = df.select(*keys, F.explode(F.array(*parts)).alias("f"))
    return per_field.select(*keys, F.col("f.field").alias("field"),
                            F.posexplode(F.col("f.toks")).alias("pos0", "token")) \
        .select(*keys, "field", (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def filter_tokens(tokens: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Drop stop words (compared in lower case) and tokens that are not letters only."""
    stop = small_side(word_list(word_lists, "stop").withColumnRenamed("word", "_lw"), row_bound(word_lists))
    alpha = tokens.where(F.col("token").rlike(tx.ALPHA_ONLY))
    return (alpha.withColumn("_lw", F.lower("token"))
            .join(stop, "_lw", "left_anti").drop("_lw"))


def lemmatize(kept: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``term``: the lemma when it differs from the token as written and is not
    ``-PRON-``, else the lower-cased token. The lemma keeps the table's case."""
    lt = small_side(lemma_table(lemmas).withColumnRenamed("token", "_lw"), row_bound(lemmas))
    joined = kept.withColumn("_lw", F.lower("token")).join(lt, "_lw", "left")
    use_lemma = F.col("lemma").isNotNull() & (F.col("lemma") != F.col("token")) & (F.col("lemma") != F.lit("-PRON-"))
    return joined.withColumn("term", F.when(use_lemma, F.col("lemma")).otherwise(F.col("_lw"))) \
        .drop("_lw", "lemma")


def terms(df: DataFrame, keys: list[str], fields: dict[str, str], word_lists: DataFrame,
          lemmas: DataFrame) -> DataFrame:
    """Normalised terms: ``keys + [field, pos, token, term]`` for kept tokens."""
    return lemmatize(filter_tokens(tokenize(df, keys, fields), word_lists), lemmas)


def add_terms(df: DataFrame, columns: dict[str, str], word_lists: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``df`` with the terms of text columns as arrays, in order; null text gives null.

    ``columns`` maps each new column to its source column. Terms are those of :func:`terms`.
    """
    stop = word_list(word_lists, "stop").withColumn("stop", F.lit(True))
    table = stop.join(lemma_table(lemmas).withColumnRenamed("token", "word"), "word", "full")

    def term(token: Column, found: Column) -> Column:
        lemma, lower = found["lemma"], F.lower(token)
        use_lemma = lemma.isNotNull() & (lemma != token) & (lemma != F.lit("-PRON-"))
        return F.when(found["stop"].isNull(), F.when(use_lemma, lemma).otherwise(lower))

    def words(source: str) -> Column:
        return F.filter(tx.extract_all(F.coalesce(source, F.lit("")), tx.WORD_TOKEN), lambda t: t.rlike(tx.ALPHA_ONLY))

    # Each step has its own projection, so that no array is made twice.
    split = df.withColumns({f"_words_{out}": words(source) for out, source in columns.items()})
    split = split.withColumns({f"_lower_{out}": F.transform(f"_words_{out}", F.lower) for out in columns})
    found = look_up_words(split, {f"_found_{out}": f"_lower_{out}" for out in columns}, table)
    return found.select(*df.columns, *[
        F.when(F.col(source).isNotNull(), F.array_compact(F.zip_with(f"_words_{out}", f"_found_{out}", term))).alias(out)
        for out, source in columns.items()])


def normalize_columns(df: DataFrame, columns: dict[str, str], word_lists: DataFrame,
                      lemmas: DataFrame) -> DataFrame:
    """Replace or add columns with the normalised text of source columns: its terms, joined by spaces.

    ``columns`` maps an output column to its source column. A text with no term left gives ''; null stays null.
    """
    found = add_terms(df, {f"_terms_{out}": source for out, source in columns.items()}, word_lists, lemmas)
    cleaned = {out: F.array_join(f"_terms_{out}", " ").alias(out) for out in columns}
    return found.select(*[cleaned.get(c, F.col(c)) for c in df.columns],
                        *[text for out, text in cleaned.items() if out not in df.columns])
