"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Other words may reveal them too, such as a name that hardly ever
stands anywhere but beside one address. Corpus co-occurrence measures this:
a term reveals an entity by their pointwise mutual information, and is marked
when that reaches a given share of the entity's own information content. Any
rare word beside an address would reach it, so such words count only where
words as rare as they are stand beside entities far more often than elsewhere.
Marked terms can be removed or generalised like the data they reveal.
DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.pins import pin

# A pattern, and a shorter one that every match holds. A match starts where its
# first run of characters does, or right after the match before it.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?+[0-9])++", r"[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
TERM = r"[\p{L}\p{M}]+"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def step(total, i):
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * (1 + i % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _keyed(documents: DataFrame) -> DataFrame:
    """Ids and texts with a hash of the text; ids may be null or repeated."""
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text")).withColumn("body", F.xxhash64("text"))


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["_id"]) & (left["body"] == right["_body"])


def _renamed(keys: DataFrame) -> DataFrame:
    return keys.withColumnsRenamed({"doc_id": "_id", "body": "_body"})


def _placed(pieces: DataFrame, *keys: str) -> DataFrame:
    """Offsets of matches from the lengths of the gaps before them."""
    upto = Window.partitionBy("doc_id", "body", *keys).orderBy("i")
    return (pieces.withColumn("end", F.sum(F.col("m.gap") + F.length("m.value")).over(upto))
            .withColumn("start", F.col("end") - F.length("m.value")))


def find_entities(documents: DataFrame, context_chars: int = 80) -> DataFrame:
    """Every entity: ``doc_id``, ``body`` (hash of its text), ``kind``, ``start``, ``end``, ``entity``, ``before``, ``after``.

    Offsets count code points and the end is exclusive. ``entity`` is the
    value in one spelling; ``before`` and ``after`` are the ``context_chars``
    characters on each side of it.
    """
    texts = _keyed(documents)
    matches = {kind: F.when(F.col("text").rlike(core),
                            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
               for kind, (pattern, core) in PATTERNS.items()}
    some = reduce(Column.__or__, [F.coalesce(F.size(kind) > 0, F.lit(False)) for kind in PATTERNS])
    found = texts.withColumns(matches).where(some).withColumns({
        f"{kind}_gaps": F.when(F.size(kind) > 0, F.split("text", pattern, -1))
        for kind, (pattern, _) in PATTERNS.items()})

    def items(kind: str) -> Column:
        def item(value: Column, i: Column) -> Column:
            gaps, size = F.col(f"{kind}_gaps"), F.lit(context_chars)
            before, after = F.get(gaps, i), F.get(gaps, i + 1)
            # A match has two characters or more, so no more of them than this fit in.
            near = context_chars // 2
            first = F.greatest(i - near, F.lit(0))
            left = F.zip_with(F.slice(gaps, first + 1, i - first), F.slice(kind, first + 1, i - first),
                              lambda gap, match: F.concat(F.right(gap, size), match))
            right = F.zip_with(F.slice(kind, i + 2, F.lit(near)), F.slice(gaps, i + 3, F.lit(near)),
                               lambda match, gap: F.concat(match, F.left(gap, size)))
            return F.struct(value.alias("value"), F.length(before).cast("bigint").alias("gap"),
                            F.right(F.concat(F.array_join(left, ""), F.right(before, size)), size).alias("before"),
                            F.left(F.concat(F.left(after, size), F.array_join(right, "")), size).alias("after"))

        return F.struct(F.lit(kind).alias("kind"), F.transform(kind, item).alias("items"))

    found = pin(found.select("doc_id", "body", F.explode(F.array(*map(items, PATTERNS))).alias("k"))
                .where("size(k.items) > 0").select("doc_id", "body", "k.kind", "k.items")
                .dropDuplicates(["doc_id", "body", "kind"]), "entities")
    placed = _placed(found.select("doc_id", "body", "kind", F.posexplode("items").alias("i", "m")), "kind")
    right = reduce(lambda rest, kind: F.when(F.col("kind") == kind, _valid(kind, F.col("m.value"))).otherwise(rest),
                   PATTERNS, F.lit(False))
    spelled = F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("m.value", "[^0-9]", "")).otherwise(
        F.lower("m.value"))
    return placed.where(right).select("doc_id", "body", "kind", "start", "end",
                                      F.concat_ws(":", "kind", spelled).alias("entity"), "m.before", "m.after")


def _words(text: str) -> Column:
    """The words of a text in lower case, each with whether it starts with a capital."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), lambda word: F.struct(
        F.lower(word).alias("term"), (F.lower(word) != word).alias("capital")))


def _word_counts(documents: DataFrame) -> DataFrame:
    """Different texts that hold each word, by spelling (``spelling``, ``n``), and how long texts are.

    Rows whose spelling is a number say how many texts have so many words;
    words themselves have no digits. Copies are found by id and hash alone and
    left out before any word is counted, so one sum per spelling is shuffled.
    """
    texts = _keyed(documents)
    copied = texts.groupBy("body").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = _renamed(pin(texts.select("doc_id", "body").join(copied, "body").where("doc_id > first")
                          .select("doc_id", "body").distinct(), "copies"))
    plain = F.when(F.col("text").contains("@"), F.regexp_replace("text", PATTERNS["email"][0], " ")).otherwise(
        F.col("text"))
    words = (texts.join(copies, _same(texts, copies), "left_anti")
             .select(F.regexp_extract_all(plain, F.lit(TERM), F.lit(0)).alias("words")))
    return (words.select(F.explode(F.concat(F.array_distinct("words"), F.array(F.size("words").cast("string")))).alias("spelling"))
            .groupBy("spelling").agg(F.count("*").alias("n")))


def revealing_terms(documents: DataFrame, entities: DataFrame, min_share: float = 0.9, beside: int = 2,
                    by_chance: float = 0.3, false_classes: float = 0.0001) -> DataFrame:
    """Terms (``term``) that reveal an entity, out of the ``beside`` words on each side of each one.

    Counts are of different texts, so copies prove nothing; a text that spells a
    word in two ways counts for both. Of the ``seen`` texts with a term, ``both`` have it in the same place beside the entity,
    which stands in a share ``q`` of all texts. The term reveals the entity
    when ``log(both / (seen q)) >= min_share * -log(q)``.

    A word seen once always does, so its class must show that it stands there
    for a reason. Words in the same number of texts (by powers of two), alike
    in having a capital, make up a share of all words. If the words in one
    place beside entities were drawn from all words, as many would be of that
    class. Its terms count when at most ``by_chance`` of those found there are
    to be expected, and so many would come up by chance with a probability of
    ``false_classes`` at most.
    """
    counts = pin(_word_counts(documents), "words")
    is_size = F.col("spelling").rlike("^[0-9]")
    n_texts, total = counts.where(is_size).agg(
        F.sum("n").cast("double"), F.sum(F.col("n") * F.col("spelling").try_cast("bigint")).cast("double")).first()
    n_texts, total = n_texts or 1.0, total or 1.0
    term = F.lower("spelling")
    words = (counts.where(~is_size).groupBy(term.alias("term"))
             .agg(F.sum("n").alias("seen"), F.sum(F.when(term != F.col("spelling"), F.col("n")).otherwise(0)).alias("capitals")))

    def nearest(side: str, reverse: bool) -> Column:
        own = F.reverse(_words(side)) if reverse else _words(side)
        return F.transform(F.slice(own, 1, beside), lambda w, i: F.struct(
            F.concat(F.lit(side), i).alias("place"), w.term.alias("term"), w.capital.alias("capital")))

    found = pin(entities.select("entity", "body", F.inline(F.concat(nearest("before", True), nearest("after", False))))
                .distinct().join(words.select("term", "seen"), "term")
                .withColumn("rarity", F.floor(F.log2("seen")).cast("int")), "beside")

    by_class = words.select(F.floor(F.log2("seen")).cast("int").alias("rarity"), F.explode(F.array(
        F.struct(F.lit(True).alias("capital"), F.col("capitals").alias("n")),
        F.struct(F.lit(False).alias("capital"), (F.col("seen") - F.col("capitals")).alias("n")))).alias("c"))
    shares = by_class.groupBy("rarity", "c.capital").agg((F.sum("c.n") / total).alias("share"))
    # Several entities of one text may share a word, which is then one sighting.
    once = found.select("place", "rarity", "capital", "term", "body").distinct()
    places = once.groupBy("place").agg(F.count("*").alias("places"))
    met = (once.groupBy("place", "rarity", "capital").agg(F.count("*").alias("met"))
           .join(places, "place").join(shares, ["rarity", "capital"])
           .withColumn("expected", F.greatest(F.col("places") * F.col("share"), F.lit(1e-9))))
    # Chernoff's bound on the chance of so many or more.
    surprise = F.col("met") * F.log(F.col("met") / F.col("expected")) - F.col("met") + F.col("expected")
    telling = met.where((F.col("expected") <= by_chance * F.col("met")) & (surprise >= -F.log(F.lit(false_classes)))).select(
        "place", "rarity", "capital")

    q = entities.groupBy("entity").agg((F.countDistinct("body") / n_texts).alias("q"))
    pairs = (found.join(F.broadcast(telling), ["place", "rarity", "capital"], "left_semi")
             .groupBy("entity", "term").agg(F.countDistinct("body").alias("both"), F.first("seen").alias("seen")).join(q, "entity"))
    share = F.log(F.col("both") / (F.col("seen") * F.col("q"))) / -F.log("q")
    return pin(pairs.where((F.col("q") < 1) & (share >= min_share)).select("term").distinct(), "terms")


def term_spans(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place where one of ``terms`` stands: ``doc_id``, ``body``, ``kind`` (term), ``start``, ``end``."""
    texts = _keyed(documents)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    hits = pin(texts.select("doc_id", "body", F.explode(words).alias("term"))
               .join(terms, "term", "left_semi").select("doc_id", "body").distinct(), "hits")
    keys = _renamed(hits)
    gaps = F.split("text", TERM, -1)
    pieces = (texts.join(keys, _same(texts, keys), "left_semi").dropDuplicates(["doc_id", "body"])
              .withColumn("gaps", gaps)
              .select("doc_id", "body", F.posexplode(F.transform(
                  F.regexp_extract_all("text", F.lit(TERM), F.lit(0)),
                  lambda value, i: F.struct(value.alias("value"),
                                            F.length(F.get("gaps", i)).cast("bigint").alias("gap")))).alias("i", "m")))
    return (_placed(pieces).withColumn("term", F.lower("m.value")).join(terms, "term", "left_semi")
            .select("doc_id", "body", F.lit("term").alias("kind"), "start", "end"))


def find_personal_data(documents: DataFrame, min_share: float = 0.9) -> DataFrame:
    """All spans of each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``body`` (hash of the text) and ``spans``, an array of
    ``order``, ``start``, ``end``, ``kind`` sorted in this order: entities by
    kind as in ``PATTERNS``, then revealing terms. A null text is empty and a
    text without findings has an empty array. Other columns are ignored.
    """
    entities = pin(find_entities(documents), "entities")
    terms = revealing_terms(documents, entities, min_share)
    kinds = [*PATTERNS, "term"]
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    spans = (entities.select("doc_id", "body", "kind", "start", "end").unionByName(term_spans(documents, terms))
             .groupBy("doc_id", "body").agg(F.array_sort(F.collect_list(
                 F.struct(order.alias("order"), "start", "end", "kind"))).alias("spans")))
    texts, spans = _keyed(documents).select("doc_id", "body"), _renamed(spans)
    empty = F.expr("cast(array() as array<struct<order:bigint,start:bigint,end:bigint,kind:string>>)")
    return texts.join(spans, _same(texts, spans), "left").select(
        "doc_id", "body", F.coalesce("spans", empty).alias("spans"))


def redact(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with entities generalised to their kind and revealing terms removed.

    ``found`` comes from :func:`find_personal_data` on the same rows. Where
    spans overlap, the first one covers the rest. A null text becomes empty.
    """
    texts = _keyed(documents)
    spans = _renamed(found.where("size(spans) > 0").dropDuplicates(["doc_id", "body"]))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                                                     s.kind.alias("kind"))))

    def step(done: Column, span: Column) -> Column:
        label = F.when(span.kind == "term", "").otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]")))
        between = F.substring(F.col("text"), (done.at + 1).cast("int"), (span.start - done.at).cast("int"))
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.when(
            span.start >= done.at, F.concat(done.out, between, label)).otherwise(done.out).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(by_start, start, step, lambda done: F.concat(
        done.out, F.substring(F.col("text"), (done.at + 1).cast("int"), F.length("text"))))
    return (texts.join(spans, _same(texts, spans), "left")
            .select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(rest).alias("text")))
