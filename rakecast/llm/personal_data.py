"""Personal data in texts, with DataFrame functions only.

E-mail addresses, network addresses, card numbers and phone numbers that pass their checks always
count. Beyond these, generators with high recall propose spans that may overlap: number-like,
mail-like and account-like ones. Boosted trees learn from format and context which proposals look
like checked finds or like generated examples of personal data, and proposals above a cutoff that
keeps precision on held-back rows are added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "other"]
NAME = "[A-Za-z0-9._%+-]"
#: A match starts where a run of its first characters does, or where the last match ended; that and the
#: possessive quantifiers keep the search linear in the text.
BASE = {
    "email": rf"(?:\G|(?<!{NAME})){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "number": r"\+?[0-9][0-9 ().-]{5,40}[0-9]",
    "mail": r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63})++",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}",
}
HINTS = r"(?i)mail|phone|tel|fax|call|mobil|card|visa|account|iban|contact|ssn|address"
FEATURES = ["length", "digits", "letters", "gaps", "dots", "plus", "at", "luhn", "longest", "spaced", "hint"]
PRECISION = 0.98
#: An example weighs as much as one of so many proposals, so that a large table doesn't outweigh the examples.
BALANCE = 20_000
#: So many examples, or proposals of their weight, make a leaf at least.
LEAF = 10
#: The cutoff must be borne out by so many held-back rows at least.
FEWEST = 30
#: Made-up examples as (label, text before, format): # stands for a digit. EXAMPLES rows are made of each.
FORMATS = [
    (1, "please call ", "+## (###) ###-####"), (1, "my phone is ", "(###) ###-####"), (1, "mobile ", "+## ### #######"),
    (1, "write to ", "jo.doe# [at] mail.example#.com"), (1, "you can mail ", "ann##(at)example.org"), (1, "contact ", "info# (at) example (dot) com"),
    (1, "to my account ", "XY## #### #### #### #### ##"), (1, "iban ", "XZ####################"),
    (0, "in version ", "#.##.###-##"), (0, "on the day ", "20##-0#-1#"), (0, "of the order ", "#########"), (0, "between ", "1### - 2###"),
    (0, "a total of ", "### ### ###"), (0, "measured ", "##.######"), (0, "the number ", "################"), (0, "at ", "######.####"),
]
EXAMPLES = 40


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as (start, end, hit, before), in code points; before: up to 24 characters.

    Growing an array copies it, so n matches are gathered in arrays of about the square root of n.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    kind = "array<struct<start:int,end:int,hit:string,before:string>>"

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["hit"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("hit"), F.right(piece["gap"], F.lit(24)).alias("before"))
        return F.when(piece["hit"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found")))

    def add_part(done: Column, part: Column) -> Column:
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        return F.concat(done, F.array(F.aggregate(part, F.struct(at.alias("at"), F.array().cast(kind).alias("found")), add)))

    def in_parts(pieces: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pieces), width), lambda at: F.slice(pieces, at, width))

    # the array of one element binds the pieces to a name, so that they are found once
    parts = F.flatten(F.transform(F.array(pieces), in_parts))
    done = F.aggregate(parts, F.array().cast(f"array<struct<at:int,found:{kind}>>"), add_part)
    return F.flatten(F.transform(done, lambda part: part["found"]))


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def is_valid(kind: str, hit: Column) -> Column:
    """Whether a match passes the check of its kind."""
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.char_length(digits(hit)).between(14, 19) & F.call_function("luhn_check", digits(hit))
    if kind == "phone":
        return F.char_length(digits(hit)).between(10, 15)
    return F.lit(True)


def checked(kind: str) -> Column:
    """The matches in the column of a kind that pass its check, as (start, kind, end)."""
    passed = F.filter(F.coalesce(f"_{kind}", F.array()), lambda s: is_valid(kind, s["hit"]))
    return F.transform(passed, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def features(hit: Column, before: Column) -> list[Column]:
    count = lambda pattern: F.regexp_count(hit, F.lit(pattern))
    return [F.char_length(hit), count("[0-9]"), count("[A-Za-z]"), count("[ ()-]"), count("[.]"), hit.startswith("+"), count("@"),
            F.call_function("luhn_check", digits(hit)), F.array_max(F.transform(F.split(hit, "[^0-9]+"), F.char_length)), before.rlike(r"(^|\s)$"), before.rlike(HINTS)]


def scan(docs: DataFrame) -> DataFrame:
    """row, doc_id, base (kind, start, end of checked finds) and proposed (start, end, hit, before) of each text."""
    text = F.coalesce("text", F.lit(""))
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")), "mail": text.rlike(r"@|\(at\)|\[at\]")}
    digit = text.rlike("[0-9]")
    find = {k: F.when(needs.get(k, digit), located(text, p)) for k, p in {**BASE, **PROPOSED}.items()}
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), *[c.alias(f"_{k}") for k, c in find.items()])
    proposed = [F.coalesce(f"_{k}", F.array()) for k in PROPOSED]
    return found.select("row", "doc_id", F.array_sort(F.concat(*map(checked, BASE))).alias("base"), F.concat(*proposed).alias("proposed"))


def with_known(found: DataFrame) -> DataFrame:
    """row, start, end, known (whether it overlaps a checked find) and FEATURES of each proposal in ``found``."""
    proposed = found.select("row", F.explode("proposed").alias("p")).select("row", "p.*", F.lit(False).alias("checked"))
    base = found.select("row", F.explode("base").alias("b")).select("row", "b.start", "b.end", F.lit(True).alias("checked"))
    spans = proposed.unionByName(base, allowMissingColumns=True)
    so_far = Window.partitionBy("row").orderBy("start", F.desc("checked")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("checked")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.max(F.when(F.col("checked"), F.col("end"))).over(so_far)
    following = F.min(F.when(F.col("checked"), F.col("start"))).over(from_here)
    known = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    measured = [F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in zip(FEATURES, features(F.col("hit"), F.col("before")), strict=True)]
    return spans.withColumn("known", known).where("not checked").select("row", "start", "end", "known", *measured)


def merged(spans: DataFrame) -> DataFrame:
    """(row, start, end) with overlapping spans of one row made one."""
    order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.select("row", "start", "end", F.coalesce(reach <= F.col("start"), F.lit(True)).cast("int").alias("opens"))
    group = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return opens.withColumn("group", group).groupBy("row", "group").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("group")


def examples(spark: SparkSession) -> DataFrame:
    """Labelled spans made from FORMATS: label, order (a hash) and FEATURES."""
    kinds = F.inline(F.array(*[F.struct(F.lit(float(y)).alias("label"), F.lit(b).alias("before"), F.lit(f).alias("format")) for y, b, f in FORMATS]))
    filled = F.expr("array_join(transform(split(format, ''), (c, i) -> if(c = '#', cast(pmod(xxhash64(id, format, i), 10) as string), c)), '')")
    rows = spark.range(EXAMPLES).select("id", kinds).withColumn("hit", filled)
    measured = [F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in zip(FEATURES, features(F.col("hit"), F.col("before")), strict=True)]
    return rows.select("label", F.xxhash64("id", "format").alias("order"), *measured)


def choose(candidates: DataFrame) -> DataFrame:
    """The proposals worth adding, from ``candidates`` (row, start, end, known and FEATURES).

    known is whether a proposal overlaps a checked find. All proposals and the examples are learned
    from; a third of these only set the cutoff. Proposals with the same features are counted and
    weighed as one row. Nothing is added where no cutoff has the wanted precision.
    """
    as_vector = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    third = lambda order: (F.pmod(order, F.lit(3)) == 0).alias("held")
    unit = max(1.0, candidates.count() / BALANCE)
    counted = candidates.groupBy(F.col("known").cast("double").alias("label"), third(F.xxhash64("row", "start", "end")), *FEATURES).agg(F.count("*").alias("n"))
    made_up = examples(candidates.sparkSession).select("label", third(F.col("order")), *FEATURES, F.lit(1).cast("bigint").alias("n"), F.lit(unit).alias("weight"))
    labelled = as_vector(counted.withColumn("weight", F.col("n").cast("double")).unionByName(made_up)).drop(*FEATURES)
    labelled = write_and_read(candidates.sparkSession, labelled, "labelled_spans")
    learned = labelled.where("not held")
    smallest = LEAF * unit / learned.agg(F.sum("weight")).first()[0]
    model = GBTClassifier(maxIter=8, maxDepth=3, weightCol="weight", minWeightFractionPerNode=smallest, seed=1).fit(learned)
    chance = F.round(vector_to_array("probability")[1], 3)
    scored = model.transform(labelled.where("held")).groupBy(chance.alias("chance")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("weight"), F.sum("n").alias("n"))
    cutoff, good, weight, n = 2.0, 0.0, 0.0, 0
    for r in scored.orderBy(F.desc("chance")).collect():
        good, weight, n = good + r.good, weight + r.weight, n + r.n
        if n >= FEWEST and good >= PRECISION * weight:
            cutoff = r.chance
    return model.transform(as_vector(candidates.where("not known"))).where(chance >= cutoff)


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans for each row of ``docs`` (doc_id, text).

    base and spans are arrays of (start, kind, end) in code points, end exclusive, sorted; kind is a
    place in KINDS. spans holds base and what the trees added, as the last kind, with overlapping
    additions of one document merged. Null and empty texts have none; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    found = write_and_read(spark, scan(docs), "personal_data")
    candidates = write_and_read(spark, with_known(found), "proposed_spans")
    one = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    more = merged(choose(candidates)).groupBy("row").agg(F.collect_list(one).alias("more"))
    return found.join(more, "row", "left").select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array()))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_spans(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("bigint").alias(f"n_{k}") for n, k in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
