"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import exact_ratio

# A letter with all letters and combining marks that follow it.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"

LOW_SCORES = (1, 2)


def review_terms(reviews: DataFrame) -> DataFrame:
    """Per word of the review comments, the reviews that hold it and the share with a low score.

    Words are compared in lower case, accents count. A review counts once per
    word, in title and message together; exact repeats of a review and reviews
    without a score don't count. Words are counted within each task before they
    are shuffled, so a word that most reviews hold is no burden.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), F.lower))
    scored = reviews.filter(F.col("review_score").isNotNull()).distinct()
    return (scored.select(F.explode(words).alias("word"), F.col("review_score").isin(*LOW_SCORES).alias("low"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low"))
            .select("word", "reviews",
                    exact_ratio(F.col("low"), F.col("reviews"), 2, factor=100, precision=5).alias("low_pct")))
