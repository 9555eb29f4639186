"""Personal data and credentials in texts, with DataFrame functions only.

1. Fixed rules find mail addresses, IPv4 addresses, payment cards and international phone
   numbers; what they find is always reported.
2. Generators with high recall propose further spans, which may overlap: long numbers,
   random-looking tokens, bank accounts and mail addresses that are spelled out.
3. Gradient-boosted trees weigh each proposal by its format and by the words before it.
   They are trained on made-up phrases (PHRASES), and a threshold for each kind is
   set on phrases held out from training, so that nearly all accepted spans are right.
   The trees become one column expression, so texts are read in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kind, a text that a document must hold for its pattern to match, and the pattern. Possessive
#: quantifiers and the tests of the character before keep very long runs of characters linear.
RULES = (
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", "", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"),
    ("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]"),
)
GENERATORS = (
    ("number", "", r"(?<![A-Za-z0-9+])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![A-Za-z0-9])"),
    ("secret", "", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+"),
    ("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    ("address", "", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+ ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{2,63}+ ?"
                    r"(?:\(dot\)|\[dot\]|\.| dot ) ?[A-Za-z]{2,12}(?![A-Za-z])"),
)

#: Made-up phrases to learn from, personal (1) or not (0). # is a digit, * a hex digit, ? a letter or digit, ~ a word.
PHRASES = {
    1: ("call me on ### ### ####", "tel. (###) ###-####", "mobile 0### #######", "~ phone: ###-###-####", "Telefon 0## ########",
        "fax ### ### ## ##", "my number is ###-###-####", "ssn ###-##-####", "~ social security ###-##-####", "passport no. #########",
        "tax id ###-##-####", "account number ##########", "account ## ## ## ########", "card ################",
        "IBAN DE## #### #### #### #### ##", "~ iban GB##ABCD##############", "pay to FR## #### #### #### #### #### ###",
        'token = "****************************************"', "token=********************************", 'api_key: "????????????????????????"',
        "secret ????????????????????????????????", "password = ????????????????", "Authorization: Bearer ????????????????????????????",
        "access key AKIA????????????????", '~ token = "****************************************" ~', "auth ????????????????????",
        "~ (at) ~ (dot) com", "write to ~.~ [at] ~ [dot] org", "~ at ~ dot com", "mail ~## (at) ~.net"),
    0: ("version ########", "isbn 978-#-##-######-#", "order ################", "invoice no. ##########", "~ ################ ~",
        "20##-0#-1# 1#:##:##", "20##-0#-2#", "population ### ### ###", "### ### ###", "build #########", "~ ########## ~", "part ##-#####-##",
        "lines ####-####", "~ ### #### ~ ##", "~ ############ ~", "row ########", "~ ###.###.### ~",
        "commit ****************************************", "sha256 ****************************************************************",
        "md5 ********************************", "see /~/~/20##/~-~-~", "~-~-~-~-~", "~_~_~_##", "~/~/~/~/~.html", "~-~-####-~-~",
        "revision ****************", "ISSN AB## #### ####", "plate AB12 CDEF GHIJ", "MODEL XY## ABCD EFGH",
        "look at ~.We", "~ at ~. ~", "meet at ~ dot ~ing"),
}
WORDS = ("account", "river", "winter", "people", "lamp", "table", "musik", "haus", "ville", "ciudad", "again", "order", "small", "yellow")
#: Words before a span that speak for or against it.
FOR = (r"(?i)(?:call|tel|phone|mobile|fax|my number|telefon)\W*(?:\w+\W+)?$", r"(?i)(?:ssn|security|passport|tax|account|card|iban|pay)\W*(?:\w+\W+){0,2}$",
       r"(?i)(?:token|key|secret|password|passwd|pwd|bearer|auth)\W*$")
AGAINST = r"(?i)(?:version|isbn|issn|order|invoice|build|part|row|line|commit|sha\d*|md5|revision|population|model|plate)s?\W*(?:no\W+)?$"


def places(text: Column, held: str, pattern: str) -> Column:
    """[(start, end, match, before)] of all matches in code points, `before` being up to 24 characters of context."""
    item = "struct<start:bigint,end:bigint,match:string,before:string>"
    nothing = F.array().cast(f"array<{item}>")
    # Texts between matches, each with the match that follows; the last has none.
    pieces = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                 lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))), lambda p: p["match"].isNotNull())

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        place = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"), F.right(piece["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(place)).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), nothing.alias("out")), add)
        return F.transform(F.array(done), lambda d: F.struct(d["at"].alias("at"), F.concat(state["out"], F.array(d["out"])).alias("out")))[0]

    def running(pieces: Column) -> Column:
        # In blocks, so that the growing result isn't copied for every match.
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(256)), lambda i: F.slice(pieces, i, F.lit(256)))
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{item}>>").alias("out"))
        return F.flatten(F.aggregate(blocks, begin, add_block)["out"])

    found = F.transform(F.array(pieces), lambda p: F.when(F.size(p) > 0, running(p)).otherwise(nothing))[0]
    return F.when(text.contains(held), found).otherwise(nothing) if held else found


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the rule for `kind` counts."""
    if kind == "ip":
        return match.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def features(kind: int, place: Column) -> Column:
    """Format and context of a proposed span, as numbers."""
    match, before = place["match"], place["before"]
    digits, letters = F.length(_digits(match)), F.length(F.regexp_replace(match, "[^A-Za-z]", ""))
    tests = [F.call_function("luhn_check", _digits(match)), match.rlike("^[0-9a-f]+$"), match.rlike(r"^(?:19|20)\d\d[-.]?[01]\d"), match.rlike(r"^\(?0"),
             match.rlike("[(\\[]"), match.rlike(r"^\d{3}-\d\d-\d{4}$"), *[before.rlike(p) for p in FOR], before.rlike(AGAINST),
             before.rlike("[=:]\\s*[\"']?$")]
    numbers = [F.lit(kind), digits, letters, F.length(match), F.length(F.regexp_replace(match, "[A-Za-z0-9]", "")),
               F.size(F.array_distinct(F.split(match, ""))), F.size(F.split(match, r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"))]
    return F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in (*numbers, *tests)])


def proposals(text: Column) -> Column:
    """[(kind, start, end, features)] of all generators; tokens without digits are left out."""
    def proposed(number: int, kind: str, held: str, pattern: str) -> Column:
        found = F.filter(places(text, held, pattern), lambda p: p["match"].rlike("[0-9]") | F.lit(kind == "address"))
        return F.transform(found, lambda p: F.struct(F.lit(number).alias("kind"), p["start"].alias("start"), p["end"].alias("end"),
                                                     features(number, p).alias("features")))

    return F.concat(*[proposed(number, *generator) for number, generator in enumerate(GENERATORS)])


def certain(text: Column) -> Column:
    """[(kind, start, end)] of all valid matches of the rules."""
    def ruled(kind: str, held: str, pattern: str) -> Column:
        return F.transform(F.filter(places(text, held, pattern), lambda p: is_valid(kind, p["match"])),
                           lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))

    return F.concat(*[ruled(*rule) for rule in RULES])


def phrases(spark: SparkSession, each: int) -> DataFrame:
    """`each` made-up texts from every phrase, with its label, the same in every run."""
    rows = spark.createDataFrame([(label, p) for label, all_ in PHRASES.items() for p in all_], "label int, phrase string").coalesce(1)
    rows = rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(each))))
    pools = {"#": "0123456789", "*": "0123456789abcdef", "?": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"}

    def filled(char: Column, at: Column) -> Column:
        draw = F.xxhash64("phrase", "n", at)
        out = F.when(char == "~", F.element_at(F.array(*[F.lit(w) for w in WORDS]), (F.pmod(draw, F.lit(len(WORDS))) + 1).cast("int")))
        for sign, pool in pools.items():
            out = out.when(char == sign, F.substring(F.lit(pool), (F.pmod(draw, F.lit(len(pool))) + 1).cast("int"), F.lit(1)))
        return out.otherwise(char)

    return rows.select("label", "n", F.array_join(F.transform(F.split("phrase", ""), filled), "").alias("text"))


def tree_expression(description: str) -> Callable[[Column], Column]:
    """The value of one decision tree, given its printed form, as an expression over an array of features."""
    lines = iter(re.findall(r"If \(feature (\d+) <= ([-\d.E]+)\)|Predict: ([-\d.E]+)", description))

    def node() -> Callable[[Column], Column]:
        feature, limit, value = next(lines)
        if value:
            return lambda f: F.lit(float(value))
        low, high = node(), node()
        return lambda f: F.when(f[int(feature)] <= float(limit), low(f)).otherwise(high(f))

    return node()


def margin(model: GBTClassificationModel, values: Column) -> Column:
    """The boosted trees' sum for one array of features; above 0 it speaks for personal data."""
    trees = [F.lit(w) * tree_expression(t.toDebugString)(values) for t, w in zip(model.trees, model.treeWeights, strict=True)]
    return reduce(lambda a, b: a + b, trees)


def fit_detector(spark: SparkSession, each: int = 60, trees: int = 12, precision: float = 0.98) -> Callable[[Column], Column]:
    """Train on `each` texts a phrase; returns the test of whether a proposal is accepted.

    A third of the texts is held out. A kind's threshold is the lowest margin from which on the
    held-out proposals are right in the share `precision`; a kind that never gets there accepts none.
    """
    proposed = (phrases(spark, each).select("label", (F.col("n") % 3 == 0).alias("held_out"), F.explode(proposals(F.col("text"))).alias("p"))
                .select(F.col("label").cast("double").alias("label"), "held_out", "p.kind", "p.features"))
    learned = proposed.where("NOT held_out").withColumn("vector", array_to_vector("features"))
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(learned)
    tested = proposed.where("held_out").select("kind", "label", margin(model, F.col("features")).alias("margin"))
    above = Window.partitionBy("kind").orderBy(F.desc("margin"))
    right = tested.withColumn("right", F.avg("label").over(above)).where((F.col("right") >= precision) & (F.col("margin") > 0))
    least = dict(right.groupBy("kind").agg(F.min("margin")).collect())
    limits = F.array(*[F.lit(float(least.get(kind, "inf"))) for kind in range(len(GENERATORS))])
    return lambda p: margin(model, p["features"]) >= F.get(limits, p["kind"])


def personal_data(docs: DataFrame, accepts: Callable[[Column], Column] | None = None) -> DataFrame:
    """(doc_id, base, added) for every row of docs (doc_id, text); lists of (kind, start, end).

    Places are in code points, the end exclusive, and lists are in the order of RULES and
    GENERATORS, then by start. `base` holds what the rules find, `added` the accepted proposals
    that overlap nothing of it and lie inside no longer one. `accepts` is what `fit_detector` returns; without
    it, one is trained. NULL, empty and blank texts have empty lists. Repeated rows each give
    their row, and other columns are ignored, whatever their names.
    """
    accepts = accepts or fit_detector(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"))
    kinds = F.array(*[F.lit(kind) for kind, _, _ in GENERATORS])
    found = found.select("doc_id", certain(F.col("text")).alias("base"), F.filter(proposals(F.col("text")), accepts).alias("accepted"))
    new = F.filter("accepted", lambda p: ~(
        F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"]))
        | F.exists("accepted", lambda a: (a["start"] <= p["start"]) & (p["end"] <= a["end"]) & (a["end"] - a["start"] > p["end"] - p["start"]))))
    return found.select("doc_id", "base", F.transform(new, lambda p: F.struct(
        F.get(kinds, p["kind"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end"))).alias("added"))


def span_digests(found: DataFrame) -> DataFrame:
    """Per document of `personal_data`: counts by rule, a digest of what the rules found, and all spans as text."""
    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, _, _ in RULES], F.sha2(text(F.col("base")), 256).alias("base_sha256"),
                        text(F.concat("base", "added")).alias("spans"))
