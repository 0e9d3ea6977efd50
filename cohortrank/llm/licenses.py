"""Licence mentions in texts, by ordered signature rules.

A rule has a label, a priority, a context, a keyword and a regular expression. It runs
only on texts that have its context and its keyword. Where the match of a stronger rule, or a longer one of
the same priority, contains another, the inner one is dropped. Rules see texts as
lower-case words joined by single spaces, so they need not provide for punctuation
or line breaks.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"apache": "apache license", "gpl": "general public license", "mit": "mit license"}

# label, name, version and short names of each licence, as words; without version it is the family
LICENSES = """
0bsd | bsd zero clause license | | 0bsd / zero clause bsd
afl-3.0 | academic free license | 3(?: 0)? | afl
agpl | | | agpl / gnu agpl / affero gpl
agpl-3.0 | gnu affero general public license | 3(?: 0)? | agpl / gnu agpl / affero gpl
apache | | | apache
apache-1.1 | apache license | 1 1 | apache / asl
apache-2.0 | apache license | 2(?: 0)? | apache / asl
artistic-1.0 | artistic license | 1 0 | artistic
artistic-2.0 | artistic license | 2(?: 0)? | artistic
bsd | | | bsd
bsd-2-clause | bsd 2 clause license | | bsd 2 clause / 2 clause bsd / two clause bsd / simplified bsd / freebsd
bsd-3-clause | bsd 3 clause license | | bsd 3 clause / 3 clause bsd / three clause bsd / new bsd / modified bsd / revised bsd
bsd-4-clause | bsd 4 clause license | | bsd 4 clause / 4 clause bsd / four clause bsd / original bsd
bsl-1.0 | boost software license | 1(?: 0)? | bsl / boost
busl-1.1 | business source license | 1 1 | busl / bsl
cc0-1.0 | | | cc0 1 0 / cc0 / cc zero / creative commons zero
cddl-1.0 | common development and distribution license | 1(?: 0)? | cddl
cecill-2.1 | cecill free software license agreement | 2 1 | cecill
ecl-2.0 | educational community license | 2(?: 0)? | ecl
epl-1.0 | eclipse public license | 1(?: 0)? | epl
epl-2.0 | eclipse public license | 2(?: 0)? | epl
eupl-1.2 | european union public license | 1 2 | eupl
gfdl-1.3 | gnu free documentation license | 1 3 | gfdl / gnu fdl
gpl | | | gpl / gnu gpl
gpl-1.0 | gnu general public license | 1(?: 0)? | gpl / gnu gpl
gpl-2.0 | gnu general public license | 2(?: 0)? | gpl / gnu gpl
gpl-3.0 | gnu general public license | 3(?: 0)? | gpl / gnu gpl
isc | isc license | | isc
lgpl | | | lgpl / gnu lgpl
lgpl-2.0 | gnu library general public license | 2(?: 0)? | lgpl / gnu lgpl
lgpl-2.1 | gnu lesser general public license | 2 1 | lgpl / gnu lgpl
lgpl-3.0 | gnu lesser general public license | 3(?: 0)? | lgpl / gnu lgpl
mit | mit license | | mit / expat
mit-0 | mit no attribution license | | mit 0 / mit no attribution
mpl | | | mpl
mpl-1.1 | mozilla public license | 1 1 | mpl
mpl-2.0 | mozilla public license | 2(?: 0)? | mpl
ms-pl | microsoft public license | | ms pl
odbl-1.0 | open database license | 1(?: 0)? | odbl
ofl-1.1 | sil open font license | 1 1 | ofl / sil ofl
osl-3.0 | open software license | 3(?: 0)? | osl
postgresql | postgresql license | | postgresql
python-2.0 | python software foundation license | 2(?: 0)? | python / psf
unlicense | | | unlicense
upl-1.0 | universal permissive license | 1(?: 0)? | upl
wtfpl | do what the fuck you want to public license | | wtfpl
zlib | zlib license | | zlib
"""

# short names that mean nothing but the licence, so they count without licence wording if a version follows
CLEAR = {"gpl", "gnu gpl", "lgpl", "gnu lgpl", "agpl", "gnu agpl", "gnu fdl", "gfdl", "eupl", "cddl", "cecill"}
CLEAR_WHOLE = re.compile(r"cc0|unlicense|wtfpl|creative commons zero|(?:bsd )?(?:[234]|two|three|four) clause(?: bsd)?")

# label, keyword and pattern of the sentences that mark licence texts, headers and links; `~` is a gap of some words.
# No pattern may match again inside its own match, as texts are cut at each match.
SENTENCES = """
0bsd | this software for any purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is
agpl-3.0 | affero general public | gnu affero general public license(?: version 3)? as published by the free software foundation (?:either )?version 3
apache-1.1 | redistributions of source | redistributions of source code must retain~ may not be called apache
apache-2.0 | apache org licenses | apache org licenses license 2 0
apache-2.0 | distributed under the license is | software distributed under the license is distributed on an as is basis
apache-2.0 | each contributor hereby grants | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
bsd | redistributions of source | redistributions of source code must retain
bsd | redistribution and use in | redistribution and use in source and binary forms with or without modification are permitted(?!~ redistributions of source)
bsd-2-clause | redistributions in binary | redistributions of source code must retain~ provided with the distribution this software is provided
bsd-3-clause | endorse or promote | redistributions of source code must retain~ endorse or promote
bsd-4-clause | all advertising materials | redistributions of source code must retain~ all advertising materials~ endorse or promote products
bsl-1.0 | person or organization obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
cc0-1.0 | publicdomain zero | publicdomain zero 1 0
epl-1.0 | epl v10 | legal epl v10
epl-2.0 | epl | legal epl (?:v20|2 0)
gpl-2.0 | general public | gnu general public license(?: version 2)? as published by the free software foundation (?:either )?version 2
gpl-2.0 | general public | gnu general public license version 2 as published by the free software foundation
gpl-3.0 | general public | gnu general public license(?: version 3)? as published by the free software foundation (?:either )?version 3
isc | this software for any purpose | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
lgpl-2.0 | library general public | gnu library general public license as published by the free software foundation (?:either )?version 2
lgpl-2.1 | lesser general public | gnu lesser general public license(?: version 2 1)? as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | lesser general public | gnu lesser general public license(?: version 3)? as published by the free software foundation (?:either )?version 3
mit | permission is hereby granted | permission is hereby granted free of charge
mit | this permission notice shall | the above copyright notice and this permission notice shall be included in all copies or substantial portions
mit-0 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software~ furnished to do so the software is
mpl-2.0 | mozilla org | mozilla org mpl 2 0
ms-pl | reciprocal grant | each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution
ofl-1.1 | the font software | permission is hereby granted free of charge to any person obtaining a copy of the font software
postgresql | without a written agreement | this software and its documentation for any purpose without fee and without a written agreement is hereby granted
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
upl-1.0 | and or data | permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data
wtfpl | what the fuck you want | you just do what the fuck you want to
zlib | must not be misrepresented | the origin of this software must not be misrepresented
zlib | authors be held liable | this software is provided as is without any express or implied warranty in no event will the authors be held liable
"""

CC_PARTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s(?: works)?", "sa": "share ?alike"}
CC_KINDS = ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa")

GRANTED = "(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?"
# priority, strength, what else the text must have, and form of the mentions of a licence
NAMED = (
    (2, 0.95, "license", GRANTED + "{}"),
    (3, 0.9, "license", "license (?:is )?(?:the )?{}"),
    (4, 0.8, "license", "{}"),
)
SHORT = (
    (1, 1.0, "spdx license", "spdx license identifier {}"),
    (1, 1.0, "spdx license", "(?:or|and) {}"),
    (2, 0.95, " under ", GRANTED + "{}(?: license)?"),
    (3, 0.9, "license", "license (?:is |under )?(?:the )?{}"),
    (4, 0.8, "license", "{} licensed?"),
    (5, 0.7, "licenses", "licenses {}"),
)


def signature_rules() -> list[dict]:
    """Every form of every licence, the marked sentences, and a last rule for a grant that names no known licence."""
    rules = []

    def add(label: str, priority: int, strength: float, context: str, keyword: str, pattern: str) -> None:
        rules.append({"rule": len(rules), "label": label, "priority": priority, "strength": strength,
                      "context": context, "keyword": keyword, "pattern": pattern})

    def add_short(label: str, short: str, version: str, clear: bool) -> None:
        name = short + (f"(?: license)?(?: version)? ?v? ?{version}" if version else "")
        for priority, strength, context, form in SHORT:
            add(label, priority, strength, context, f" {short}", form.format(name))
        if clear:
            add(label, 5, 0.7, "", f" {short}", name)

    add("unknown", 9, 0.3, "license", " under ", "(?:licensed|released) under (?:the |a )?[^ ]+(?: [^ ]+)? license")
    for line in LICENSES.strip().splitlines():
        label, name, version, shorts = (x.strip() for x in line.split("|"))
        for priority, strength, context, form in NAMED if name else ():
            given = f"(?: version)? (?:v ?)?{version}" if version else ""
            add(label, priority, strength, context, name, form.format(name + given))
        for short in shorts.split(" / "):
            add_short(label, short, version, bool(version and short in CLEAR or CLEAR_WHOLE.match(short)))
    for kind in CC_KINDS:
        words = " ".join(CC_PARTS[x] for x in kind.split())
        for version in ("", "1 0", "2 0", "2 5", "3 0", "4 0"):
            label = f"cc {kind} {version}".strip().replace(" ", "-")
            label = f"{label[:-2]}.{label[-1]}" if version else label
            add_short(label, f"cc {kind}", version, bool(version))
            add(label, 4, 0.8, "", "creative commons attribution",
                f"creative commons {words}" + (f"(?: license)?(?: version)? {version}|creative commons {words}"
                                               f" international(?: public)? license {version}" if version else ""))
            if version:
                add(label, 5, 0.7, "licenses", "creativecommons org", f"creativecommons org licenses {kind} {version}")
    for line in SENTENCES.strip().splitlines():
        label, keyword, pattern = (x.strip() for x in line.split(" | "))
        add(label, 2, 0.9, "", keyword, pattern.replace("~", "(?: [^ ]++){0,200}?"))
    return rules


def _grouped_rules() -> list[dict]:
    """The rules by what else a text must have, then by keyword, so that each is looked for once."""
    groups: dict[str, dict[str, list[dict]]] = {}
    for r in signature_rules():
        groups.setdefault(r["context"], {}).setdefault(r["keyword"], []).append(r)
    return [{"context": c, "keywords": [{"keyword": k, "rules": rules} for k, rules in by.items()]}
            for c, by in groups.items()]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions in each whole text of `docs` (`doc_id`, `text`).

    Returns per row `doc_id`, `n_words`, `n_base` (places where one of `PHRASES`
    stands), `first_word` and `last_word` (where the first and the last of them
    start; null without any), `base_labels`, `labels` (with those of the signature
    rules; both sorted and comma-joined) and `score`, the strength of the strongest
    mention. Null is empty text.
    """
    # the phrases are ASCII, and lower() turns no other letter into one of theirs
    words = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), BREAKS, " "))
    rows = docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).cast("long").alias("n_words"),
        # a word before the text keeps a phrase at its start from being the first cut
        F.concat(F.lit("^ "), "words", F.lit(" ")).alias("text"))
    cuts = F.when(F.col("text").contains("licen"), F.split("text", f"(?= (?:{'|'.join(PHRASES.values())}) )"))
    rows = rows.withColumn("cuts", cuts).withColumn("n_base", F.coalesce(F.size("cuts") - 1, F.lit(0)).cast("long"))
    base = F.filter(F.array(*[F.when(F.col("text").contains(f" {p} "), F.lit(k)) for k, p in PHRASES.items()]),
                    lambda x: x.isNotNull())
    groups = F.from_json(F.lit(json.dumps(_grouped_rules())),
                         "array<struct<context:string,keywords:array<struct<keyword:string,rules:array<struct<"
                         "rule:int,label:string,priority:int,strength:double,pattern:string>>>>>>")
    # both spellings have the same length, so places stay
    rows = rows.withColumn("spelled", F.replace("text", F.lit("licence"), F.lit("license")))
    keywords = F.flatten(F.transform(F.filter(groups, lambda g: F.contains("spelled", g["context"])),
                                     lambda g: F.filter(g["keywords"], lambda k: F.contains("spelled", k["keyword"]))))
    # cutting the text where a rule matches gives each match's place by the lengths of the pieces before it
    matched = F.transform(
        F.flatten(F.transform(keywords, lambda k: k["rules"])),
        lambda r: F.struct(r["rule"].alias("rule"), r["label"].alias("label"), r["priority"].alias("priority"),
                           r["strength"].alias("strength"),
                           F.transform(F.split("spelled", F.concat(F.lit("(?<= )(?=(?:"), r["pattern"], F.lit(") )"))),
                                       lambda piece: F.struct(
                                           F.length(piece).alias("step"),
                                           F.coalesce(F.length(F.regexp_substr(piece, F.concat(
                                               F.lit("^(?:"), r["pattern"], F.lit(")(?= )")))), F.lit(0)).alias("size")))
                           .alias("pieces")))
    rows = rows.select(
        "row", "doc_id", "n_words", "n_base",
        F.when(F.col("n_base") > 0, _spaces(F.get("cuts", F.lit(0)))).cast("long").alias("first_word"),
        F.when(F.col("n_base") > 0, _spaces(F.col("text")) - _spaces(F.element_at("cuts", -1))).cast("long")
        .alias("last_word"), F.coalesce(base, F.array().cast("array<string>")).alias("base"),
        F.filter(matched, lambda m: F.size(m["pieces"]) > 1).alias("matched"))
    kept = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    hits = (rows.select(*kept, F.explode_outer("matched").alias("m"))
            .select(*kept, "m.rule", "m.label", "m.priority", "m.strength", F.posexplode_outer("m.pieces").alias("nth", "piece")))
    before = Window.partitionBy("row", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    hits = (hits.withColumn("start", F.sum("piece.step").over(before))
            .withColumn("end", F.col("start") + F.col("piece.size"))
            .withColumn("label", F.when(F.col("piece.size") > 0, F.col("label"))))
    # a hit falls to one that begins no later, ends no earlier and is stronger or longer
    reach = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    longer = (Window.partitionBy("row", "priority").orderBy("start", F.desc("end"), "label")
              .rowsBetween(Window.unboundedPreceding, -1))
    levels = sorted({r["priority"] for r in signature_rules()})
    inside = F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("end"))).over(longer) >= F.col("end"), F.lit(False))
    for level in levels[:-1]:
        most = F.max(F.when((F.col("priority") == level) & F.col("label").isNotNull(), F.col("end"))).over(reach)
        inside = inside | F.coalesce((F.col("priority") > level) & (most >= F.col("end")), F.lit(False))
    own = (hits.withColumn("inside", inside).groupBy(*kept)
           .agg(F.collect_set(F.when(~F.col("inside"), F.col("label"))).alias("own"),
                F.max(F.when(~F.col("inside") & F.col("label").isNotNull(), F.col("strength"))).alias("strength")))
    return own.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                      F.array_join("base", ",").alias("base_labels"),
                      F.array_join(F.array_sort(F.array_union("base", "own")), ",").alias("labels"),
                      F.coalesce("strength", F.when(F.col("n_base") > 0, 0.8), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions in every text of `documents`."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
