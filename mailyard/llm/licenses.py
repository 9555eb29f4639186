"""License notices found by ordered signature rules, with DataFrame functions only.

A text is brought to words set apart by single spaces, so that signatures are plain
regular expressions over words. A document first passes one keyword filter; then each rule
runs only if its own keyword is there. All detections of a document are ordered by start,
length and rule priority, and one pass drops every detection that lies inside one before
it: of rules that match the same words the first in the list wins, and a bare name inside a
full notice is not reported again. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are always reported, with their labels.
BASE = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

# Label, the word that a text must hold, and the name as a pattern over lower-case words.
LICENSES = (
    ("mit", "mit", r"mit"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1-1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2-1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-3", "gnu", r"gnu (?:general public license|gpl)(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "gnu", r"gnu (?:general public license|gpl)(?: version| v)? ?2(?: 0)?"),
    ("gpl", "gnu", r"gnu (?:general public license|gpl)"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? 2(?: 0)?"),
    ("mpl-1-1", "mozilla", r"mozilla public license(?: version| v)? 1 1"),
    ("epl-2", "eclipse", r"eclipse public license(?: version| v)? 2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)? 1(?: 0)?"),
    ("eupl-1-2", "european", r"european union public licen[cs]e(?: version| v)? 1 2"),
    ("cddl-1", "distribution", r"common development and distribution license(?: version)?(?: 1(?: 0| 1)?)?"),
    ("cpl-1", "common", r"common public license(?: version)?(?: 1 0)?"),
    ("artistic-2", "artistic", r"artistic license(?: version)? 2(?: 0)?"),
    ("artistic-1", "artistic", r"artistic license"),
    ("boost-1", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0", "cc0", r"(?:cc0|creative commons zero)(?: 1 0)?"),
    ("cc-by-nc-nd", "nd", r"(?:cc|creative commons)(?: by nc nd| attribution noncommercial noderiv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "sharealike", r"creative commons attribution non ?commercial sharealike(?: [1-4] [05])?"),
    ("cc-by-nc", "nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike(?: [1-4] [05])?"),
    ("cc-by", "commons", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("ofl-1-1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1", "database", r"open database license(?: version| v)?(?: 1 0)?"),
    ("python-2", "python", r"python software foundation license(?: version)?(?: 2)?"),
    ("php-3", "php", r"php license(?: version)?(?: 3 0[01]?)?"),
    ("ruby", "ruby", r"ruby license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("openssl", "openssl", r"openssl(?: license)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("afl-3", "academic", r"academic free license(?: version| v)?(?: 3 0)?"),
    ("bsl-1-1", "business", r"business source license(?: version)?(?: 1 1)?"),
    ("sspl-1", "server", r"server side public license(?: version| v)?(?: 1)?"),
    ("elastic-2", "elastic", r"elastic license(?: version)?(?: 2(?: 0)?)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl", "gpl", r"gpl"),
    ("cddl-1", "cddl", r"cddl(?: 1 [01])?"),
    ("boost-1", "bsl", r"bsl 1 0"),
    ("bsl-1-1", "busl", r"busl 1 1"),
    ("ofl-1-1", "ofl", r"ofl(?: 1 1)?"),
    ("ms-pl", "ms", r"ms pl"),
)

# Short names with a version, which name a license without any words around them. A star stands for any ending.
SHORT = (
    ("agpl-3", "agpl*", r"(?:gnu )?agpl(?: version| ?v)? ?3(?: 0)?"),
    ("lgpl-3", "lgpl*", r"(?:gnu )?lgpl(?: version| ?v)? ?3(?: 0)?"),
    ("lgpl-2-1", "lgpl*", r"(?:gnu )?lgpl(?: version| ?v)? ?2 1"),
    ("lgpl-2", "lgpl*", r"(?:gnu )?lgpl(?: version| ?v)? ?2(?: 0)?"),
    ("gpl-3", "gpl*", r"(?:gnu )?gpl(?: version| ?v)? ?3(?: 0)?"),
    ("gpl-2", "gpl*", r"(?:gnu )?gpl(?: version| ?v)? ?2(?: 0)?"),
    ("mpl-2", "mpl*", r"mpl(?: version| ?v)? ?2(?: 0)?"),
    ("mpl-1-1", "mpl*", r"mpl(?: version| ?v)? ?1 1"),
    ("epl-2", "epl*", r"epl(?: version| ?v)? ?2(?: 0)?"),
    ("epl-1", "epl*", r"epl(?: version| ?v)? ?1(?: 0)?"),
)

_BSD = "redistribution and use in source and binary forms"
_GNU = "under the terms of the gnu {}general public license as published by the free software foundation(?: either)? version {}"
# Sentences of the license texts themselves.
TEXTS = (
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost-1", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-4-clause", "redistribution", _BSD + r" .{0,1500}?all advertising materials .{0,600}?(?:neither the name|may not be used to endorse)"),
    ("bsd-3-clause", "redistribution", _BSD + r" .{0,1500}?(?:neither the name|may not be used to endorse)"),
    ("bsd-2-clause", "redistribution", _BSD + r" .{0,900}?in binary form must reproduce"),
    ("bsd", "redistribution", _BSD),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("agpl-3", "affero", _GNU.format("affero ", "3")),
    ("lgpl-3", "lesser", _GNU.format("lesser ", "3")),
    ("lgpl-2-1", "lesser", _GNU.format("lesser ", "2 1")),
    ("gpl-3", "gnu", _GNU.format("", "3")),
    ("gpl-2", "gnu", _GNU.format("", "2")),
)

_UNDER = (r"(?:licensed|released|distributed|available|published|provided|redistributed) under (?:the )?(?:terms of (?:the )?)?"
          r"(?:(?!and |or )\w+ ){0,2}?NAME(?: licen[cs]e)?")
# How notices name a license, most telling first: the pattern around the name, and how sure it makes us. What denies a
# license makes us sure of nothing, but hides the notice inside it.
FORMS = (
    (r"(?:not|never|no longer) (?:yet |currently )?" + _UNDER, 0.0),
    (_UNDER, 1.0),
    (r"spdx license identifier NAME", 1.0),
    # Further licenses of the same SPDX expression.
    (r"(?<= (?:or|and) )NAME(?<= spdx license identifier [\w ]{1,80})", 1.0),
    (r"(?:subject to|governed by|covered by|under)(?: the)?(?: terms of the)? NAME(?: licen[cs]e)?", 0.9),
    (r"(?:license|licence) NAME", 0.8),
    # "Mit License Key" is German, and other names are products too.
    (r"NAME licen[cs]e[ds]?(?! (?:key|server|fee|number|code|plate)s? )", 0.7),
)
#: Licenses whose full name is also a figure of speech, so it counts only within a notice.
FIGURATIVE = ("artistic-1",)

#: Words without which no rule can match.
_GATE = (r" (?:licen[cs]e[ds]?|unlicense|under|subject|governed|covered|spdx|hereby|redistribution|unencumbered"
         r"|(?:[al]?g|m|e)pl(?:v?[123])?) ")
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rules() -> list[dict]:
    """License texts, every form of every license, and short and full names, in order of priority: label, keyword, pattern
    and confidence. Rules for denied licenses have an empty label."""
    found = [(*text, 1.0) for text in TEXTS]
    found += [(label, keyword, form.replace("NAME", name), sure) for form, sure in FORMS for label, keyword, name in LICENSES + SHORT]
    # Names that say "license" themselves need no words around them.
    full = [name for name in LICENSES if "licen" in name[2].replace("(?: license)?", "") and name[0] not in FIGURATIVE]
    found += [(*name, 0.6) for name in SHORT + tuple(full)]
    return [{"label": label if sure else "", "keyword": f" {keyword} ".replace("* ", ""), "pattern": f"(?<= ){pattern}(?= )", "sure": sure}
            for label, keyword, pattern, sure in found]


def _words(spaced: Column) -> Column:
    """Words in text whose every word is followed by a space."""
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row of docs.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. n_base
    counts the places of the base phrases, first_word and last_word are their smallest and
    largest start. labels adds what the rules find; both lists are distinct, sorted and
    joined by commas, empty without any. A notice that is denied ("not licensed under") adds no label. score is 1 with a base phrase, else the
    confidence of the surest notice, else 0. NULL and empty texts have no words.
    """
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    spaced = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _SEPARATORS, " ")
    rows = docs.select("doc_id", spaced.alias("spaced"))
    # A text without words is one space.
    rows = rows.withColumn("n_words", (_words(F.col("spaced")) - 1).cast("long"))

    places = []
    for phrase, label in BASE:
        parts = F.split("spaced", f"(?<= ){phrase}(?= )", -1)
        here = F.struct(F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"),
                        (_words(F.element_at(parts, 1)) - 1).cast("long").alias("first"),
                        (F.col("n_words") - _words(F.element_at(parts, -1)) + 1 - len(phrase.split())).cast("long").alias("last"))
        places.append(F.when(F.col("spaced").contains(f" {phrase} "), here))
    rows = rows.withColumn("base", F.filter(F.array(*places), lambda p: p.isNotNull()))
    rows = rows.withColumn("found", F.when(F.col("spaced").rlike(_GATE), _detected(F.col("spaced"))))

    base_labels = F.transform("base", lambda p: p["label"])
    labels = F.array_union(base_labels, F.coalesce(F.col("found.labels"), F.array().cast("array<string>")))
    return rows.select(
        "doc_id", "n_words", F.aggregate("base", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.col("found.sure"), F.lit(0.0))).alias("score"))


def _detected(spaced: Column) -> Column:
    """Labels and confidence of the detections that no other detection contains."""
    known = F.array(*[F.struct(F.lit(i).alias("order"), *[F.lit(v).alias(k) for k, v in r.items()]) for i, r in enumerate(rules())])
    likely = F.filter(known, lambda r: F.contains(spaced, r["keyword"]))

    def spans(rule: Column) -> Column:
        """Where the rule matches, as (start, -length): lengths of the texts between matches add up to the starts."""
        matches = F.regexp_extract_all(spaced, rule["pattern"], F.lit(0))
        between = F.transform(F.split(spaced, rule["pattern"], -1), lambda t: F.length(t))
        none = F.array().cast("array<struct<start:int,less:int,order:int,label:string,sure:double>>")
        one = F.zip_with(between, matches, lambda gap, match: F.struct(gap.alias("gap"), F.length(match).alias("size")))
        ends = F.struct(F.lit(0).alias("at"), none.alias("all"))
        return F.aggregate(one, ends, lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x["size"].isNull(), a["all"]).otherwise(F.array_append(a["all"], F.struct(
                (a["at"] + x["gap"]).alias("start"), (-x["size"]).alias("less"), rule["order"].alias("order"),
                rule["label"].alias("label"), rule["sure"].cast("double").alias("sure")))).alias("all")), lambda a: a["all"])

    ordered = F.array_sort(F.flatten(F.transform(likely, spans)))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure"))
    return F.aggregate(ordered, start, lambda a, x: F.when(x["start"] - x["less"] <= a["end"], a).otherwise(F.struct(
        (x["start"] - x["less"]).alias("end"), F.array_union(a["labels"], F.array(x["label"])).alias("labels"),
        F.greatest(a["sure"], x["sure"]).alias("sure"))),
        lambda a: F.struct(F.array_remove(a["labels"], "").alias("labels"), a["sure"].alias("sure")))
