"""Finds personal identifiers, and the words in their documents that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. A name in the
same document can reveal as much as the address. How much, the corpus tells: with ``N`` documents,
``n(e)`` of them holding identifier ``e``, ``n(t)`` word ``t`` and ``n(e, t)`` both,

    disclosure = log(N n(e, t) / (n(e) n(t))) / log(N / n(e))

is the share of the identifier's information that the word gives away: 0 for a word that says
nothing, 1 for one that only stands with it. A rare identifier has too few documents to tell, so the
word's information is also taken from what the identifier belongs to (:func:`_wider`), and still
divided by that of the identifier. Words from ``remove_above`` on are removed, those from
``generalise_above`` on reduced to their first letter. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

KINDS = ["email", "ip", "card", "phone", "word"]

# Possessive forms of the usual patterns: they match the same, without trying a long run of
# characters again from each of its places.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LETTER = r"\p{L}\p{M}"


def found_spans(text: Column, pattern: str | Column) -> Column:
    """All matches of ``pattern``, from left to right, as structs ``start``, ``end`` and ``value``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(values, F.slice(between, 1, F.size(values)),
                       lambda v, g: F.struct(g.alias("gap"), v.alias("value")))
    some = F.when(F.size(values) > 0, F.aggregate(pairs, first, add)["spans"])
    return F.coalesce(some, first["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """The identifiers in ``text``, by kind and then place: ``kind`` (its place in ``KINDS``),
    ``start``, ``end`` (exclusive, in characters) and ``value``."""
    tests = [
        (EMAIL, lambda v: F.lit(True)),
        (IP, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        (CARD, lambda v: (F.length(_digits(v)) <= 19) & F.call_function("luhn_check", _digits(v))),
        (PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    ]

    def passing(kind: int) -> Column:
        pattern, test = tests[kind]
        return F.transform(F.filter(found_spans(text, pattern), lambda s: test(s["value"])), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    return F.concat(*map(passing, range(len(tests))))


def _words(text: Column) -> Column:
    """The different words of ``text``: runs of letters with their marks."""
    return F.array_remove(F.array_distinct(F.split(text, f"[^{_LETTER}]+")), "")


def _wider(span: Column) -> Column:
    """What an identifier counts as: itself, and what it shares with others, as ``kind:value``.

    An e-mail address shares its name part and its domain, an IP address its network, a number all
    but its last four digits, and every identifier its kind.
    """
    kind, value = span["kind"], F.lower(span["value"])
    number = _digits(value)
    parts = (F.when(kind == KINDS.index("email"), F.array(
                value, F.regexp_extract(value, "^[^@]+@", 0), F.regexp_extract(value, "@.+$", 0)))
             .when(kind == KINDS.index("ip"), F.array(value, F.regexp_extract(value, r"^.*\.", 0)))
             .otherwise(F.array(number, F.concat(F.regexp_extract(number, "^(.*).{4}$", 1), F.lit("-")))))
    return F.transform(F.concat(parts, F.array(F.lit(""))), lambda p: F.concat_ws(":", kind, p))


def _standing() -> Column:
    """Of the rows of a group, two hashes of the set of their texts: words, or entities, with equal
    ones stand in exactly the same texts."""
    sums = [F.sum(F.xxhash64("digest", F.lit(seed)).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return F.concat_ws(":", *sums)


def revealing_words(texts: DataFrame, words: DataFrame, documents: int, least_share: float,
                    least_documents: int) -> DataFrame:
    """``digest``, ``word`` and ``disclosure`` for the words of ``texts`` that give away at least
    ``least_share`` of an identifier in the same text.

    ``texts`` has ``digest``, ``copies``, ``text`` and ``base`` (its identifiers), ``words`` each
    ``word`` of the corpus with ``n_t``. A pair counts from ``least_documents`` documents on, of which
    not all may hold the same text: what stands in one text only is no evidence, unless the word is
    part of the address itself.

    As a pair stands in no more documents than its word or its entity, neither can reach the share
    if it stands in more than ``N (n(e) / N) ** least_share`` documents. Such words and entities are
    left out before they are paired, which changes no result. Words that stand in the same texts are
    paired as one, and so are entities: a list of thousands of addresses is a few pairs.
    """
    def most(n_e: str) -> Column:
        return documents * F.pow(F.col(n_e) / documents, F.lit(least_share)) * (1 + 1e-9)

    def share(n_w: str) -> Column:
        return F.log(documents * F.col("both") / (F.col(n_w) * F.col("n_t"))) / F.log(documents / F.col("n_e"))

    spans = texts.select("digest", "copies", F.explode("base").alias("e"))
    names = F.when(F.col("e.kind") == KINDS.index("email"), _words(F.lower(F.regexp_extract("e.value", "^[^@]+", 0))))
    spans = stored(spans.select("digest", "copies", F.get(_wider(F.col("e")), F.lit(0)).alias("own"),
                                _wider(F.col("e")).alias("wider"), names.alias("names")).distinct(), "identifier-entities")
    held = spans.select("digest", "copies", "own").distinct().groupBy("own").agg(F.sum("copies").alias("n_e"))
    # What stands in every document has no information to give away.
    known = spans.join(held.withColumn("n_e", F.when(F.col("n_e") < documents, F.col("n_e"))), "own")
    # Of the identifiers behind an entity, the most frequent one of a text is given away most.
    standing = stored(known.select("digest", "copies", "n_e", F.explode("wider").alias("entity"))
                      .groupBy("digest", "copies", "entity").agg(F.max("n_e").alias("n_e")), "entities")
    entities = (standing.groupBy("entity")
                .agg(F.sum("copies").alias("n_w"), F.max("n_e").alias("top"), _standing().alias("entities"))
                .filter((F.col("n_w") >= least_documents) & (F.col("n_w") <= most("top"))))
    entities = (standing.join(entities, "entity").groupBy("digest", "entities", "n_w")
                .agg(F.max("n_e").alias("n_e"), F.max("top").alias("top")))

    widest = standing.agg(F.max(most("n_e"))).first()[0] or 0.0
    rare = stored(texts.select("digest", "copies", F.explode(_words(F.lower("text"))).alias("word"))
                  .join(words.filter(F.col("n_t") <= widest), "word"), "identifier-words")
    frequent = rare.filter(F.col("n_t") >= least_documents)
    classes = frequent.groupBy("word").agg(_standing().alias("words"), F.count("*").alias("held")).filter("held > 1")
    frequent = stored(frequent.join(classes, "word").select("digest", "copies", "word", "words", "n_t"), "word-classes")
    pairs = stored(frequent.select("digest", "copies", "words", "n_t").distinct()
                   .join(entities, "digest").filter(F.col("n_t") <= most("top")), "entity-words")
    together = (pairs.groupBy("entities", "words", "n_t").agg(F.sum("copies").alias("both"), F.count("*").alias("differing"))
                .filter((F.col("both") >= least_documents) & (F.col("differing") > 1)))
    general = (pairs.join(together, ["entities", "words", "n_t"]).groupBy("digest", "words", "n_t")
               .agg(F.max(share("n_w")).alias("share")).filter(F.col("share") >= least_share)
               .join(frequent, ["digest", "words", "n_t"]).select("digest", "word", "share"))

    named = (known.select("digest", "own", "n_e", F.explode("names").alias("word")).distinct()
             .join(rare, ["digest", "word"]).filter(F.col("n_t") <= most("n_e")))
    both = named.groupBy("own", "word").agg(F.sum("copies").alias("both"))
    named = named.join(both, ["own", "word"]).select("digest", "word", share("n_e").alias("share"))
    return (general.unionAll(named).groupBy("digest", "word")
            .agg(F.least(F.max("share"), F.lit(1.0)).alias("disclosure")).filter(F.col("disclosure") >= least_share))


def word_places(texts: DataFrame) -> DataFrame:
    """``digest``, ``word`` (in lower case), ``start`` and ``end`` of every word of ``texts``."""
    word = f"[{_LETTER}]+"
    gaps = F.transform(F.split("text", word, -1), F.length)
    found = texts.select("digest", F.posexplode(F.arrays_zip(
        F.regexp_extract_all("text", F.lit(word), F.lit(0)).alias("value"), gaps.alias("gap"))).alias("place", "w"))
    length = F.coalesce(F.length("w.value"), F.lit(0))
    end = F.sum(F.col("w.gap") + length).over(Window.partitionBy("digest").orderBy("place")).cast("int")
    return (found.select("digest", F.lower("w.value").alias("word"), (end - length).alias("start"), end.alias("end"))
            .filter("word is not null"))


def apart(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``spans`` that overlap no identifier of their text."""
    known = texts.select("digest", F.explode("base").alias("s")).select(
        "digest", F.col("s.start").alias("start"), F.col("s.start").alias("known_start"), F.col("s.end").alias("known_end"))
    # Both windows grow from their first row, which takes one pass each.
    before = F.max("known_end").over(Window.partitionBy("digest").orderBy("start"))
    after = F.min("known_start").over(Window.partitionBy("digest").orderBy(F.desc("start")))
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    known = known.join(spans.select("digest").distinct(), "digest", "left_semi")
    return (spans.unionByName(known, allowMissingColumns=True).withColumn("free", free)
            .filter("free and known_start is null").select(*spans.columns))


def find_disclosures(docs: DataFrame, generalise_above: float = 0.8, remove_above: float = 0.95,
                     least_documents: int = 2) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text) and ``spans`` for each row of ``docs``.

    ``spans`` holds ``kind``, ``start``, ``end`` and ``action`` (``remove`` or ``generalise``), by
    kind and place: every identifier, and every word of the document that reveals one of them,
    wherever it stands. A null text has none. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), text.alias("text"))
    rows = rows.withColumn("base", identifiers(F.col("text")))
    found = stored(rows.withColumn("text", F.when(F.size("base") > 0, F.col("text"))), "identifiers")
    texts = stored(found.filter("text is not null").groupBy("digest").agg(
        F.count("*").alias("copies"), F.first("text").alias("text"), F.first("base").alias("base")), "identifier-texts")

    words = docs.select(F.explode(_words(F.lower("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_t"))
    revealing = stored(revealing_words(texts, words, found.count(), generalise_above, least_documents), "revealing-words")
    action = F.when(F.col("disclosure") >= remove_above, "remove").otherwise("generalise")
    places = word_places(texts.join(revealing.select("digest").distinct(), "digest", "left_semi"))
    spans = places.join(revealing.select("digest", "word", action.alias("action")), ["digest", "word"])
    more = (apart(spans, texts).groupBy("digest").agg(F.array_sort(F.collect_list(F.struct(
        F.lit(KINDS.index("word")).alias("kind"), "start", "end", "action"))).alias("more")))
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end"), F.lit("remove").alias("action")))
    spans = F.when(F.col("more").isNull(), base).otherwise(F.concat(base, "more"))
    return found.drop("text").join(more, "digest", "left").select("doc_id", "digest", spans.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every removed span as its kind in brackets, every generalised word as its first
    letter and a full stop. Of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["action"])))
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        mask = F.when(s["action"] == "remove", F.concat(F.lit("["), F.get(names, s["kind"]), F.lit("]"))).otherwise(
            F.concat(F.substring(text, s["start"] + 1, F.lit(1)), F.lit(".")))
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), mask)
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), out.alias("out"))).otherwise(state)

    return F.aggregate(ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with the identifiers and revealing words of ``text`` masked; see :func:`find_disclosures`."""
    spans = find_disclosures(docs, **settings).groupBy("doc_id", "digest").agg(F.first("spans").alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    masked = sanitised(F.coalesce("row.text", F.lit("")), F.col("spans"))
    return (rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("digest")))
            .select(F.col("row").withField("text", F.when(F.col("row.text").isNotNull(), masked)).alias("row")).select("row.*"))
