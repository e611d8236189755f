"""License scan: ordered signature rules over the words of a text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that are no part of a word: ASCII other than letters and digits.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Detections that are put into one array at a time.
BLOCK = 256

# Phrases that are counted wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licenses as label, keyword, names and short identifiers. Names and identifiers
# are regular expressions over lower-case words separated by single blanks; the
# keyword is a word that every match of the name holds.
LICENSES = [
    ("0bsd", "bsd", "(?:zero clause|0 clause) bsd(?: license)?", "0bsd"),
    ("afl-3.0", "academic", "academic free license(?: version| v)? ?3 0", "afl 3 0"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version 3| v3)?", "agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "apache", "apache software license(?: version)? 1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache license(?: version)? 2 0", "apache 2 0"),
    ("artistic-1.0", "artistic", "(?:original )?artistic license(?: 1 0)?", "artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic license(?: version)? 2 0", "artistic 2 0"),
    ("bsd-2-clause", "bsd", "(?:simplified|2 clause|freebsd) bsd license", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause) bsd license", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause) bsd license", "bsd 4 clause"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?", "bsl 1 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by-3.0", "attribution", "creative commons attribution 3 0", "cc by 3 0"),
    ("cc-by-4.0", "attribution", "creative commons attribution 4 0", "cc by 4 0"),
    ("cc-by-sa-3.0", "sharealike", "creative commons attribution sharealike 3 0", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "sharealike", "creative commons attribution sharealike 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "noncommercial", "creative commons attribution noncommercial 4 0", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "noderivatives", "creative commons attribution noderivatives 4 0", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "noncommercial", "creative commons attribution noncommercial sharealike 4 0", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "noncommercial", "creative commons attribution noncommercial noderivatives 4 0", "cc by nc nd 4 0"),
    ("cddl-1.0", "cddl", "cddl(?: version)?(?: 1 0)?", "cddl 1 0"),
    ("cecill-2.1", "cecill", "cecill(?: free software)?(?: license)?(?: agreement)?", "cecill 2 1"),
    ("ecl-2.0", "educational", "educational community license(?: version)? 2 0", "ecl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)?(?: 1 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? 2 0", "epl 2 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: version| v)?(?: 1 2)?", "eupl 1 2"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license(?: version 1 [123])?", "gfdl 1 3(?: only| or later)?"),
    ("gpl-1.0", "general", "(?:gnu )?general public license(?: version 1| v1)", "gpl 1 0(?: only| or later)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version 2| v2)", "gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version 3| v3)", "gpl 3 0(?: only| or later)?"),
    ("isc", "isc", "isc license", "isc"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public license(?: version 2| v2)?", "lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version 2 1| v2 1)", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version 3| v3)", "lgpl 3 0(?: only| or later)?"),
    ("lppl-1.3c", "latex", "latex project public license(?: version)?(?: 1 3c)?", "lppl 1 3c"),
    ("mit", "mit", "mit license", "mit"),
    ("mit-0", "mit", "mit no attribution(?: license)?", "mit 0"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? 1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? 2 0", "mpl 2 0"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license", "ncsa"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license(?: 1 0| v1 0)?", "odbl 1 0"),
    ("odc-by-1.0", "commons", "open data commons attribution license", "odc by 1 0"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?", "ofl 1 1"),
    ("openssl", "openssl", "openssl license", "openssl"),
    ("osl-3.0", "software", "open software license(?: version| v)? ?3 0", "osl 3 0"),
    ("pddl-1.0", "dedication", "public domain dedication and license", "pddl 1 0"),
    ("php-3.01", "php", "php license(?: version)?(?: 3 01)?", "php 3 01"),
    ("postgresql", "postgresql", "postgresql license", "postgresql"),
    ("psf-2.0", "python", "python software foundation license(?: version 2)?", "psf 2 0"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense"),
    ("upl-1.0", "universal", "universal permissive license(?: version| v)?(?: 1 0)?", "upl 1 0"),
    ("w3c", "w3c", "w3c software(?: notice and)? license", "w3c"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "zlib"),
    ("zpl-2.1", "zope", "zope public license(?: version)?(?: 2 1)?", "zpl 2 1"),
]

# Sentences and addresses that stand for a license without naming it, and
# notices that name none: label, keyword, words and confidence.
SIGNATURES = [
    ("mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies", 0.95),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.95),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice", 0.9),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission", 0.95),
    ("apache-2.0", "apache", "www apache org licenses license 2 0", 0.95),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0", 0.95),
    ("gpl", "gnu", "www gnu org licenses gpl", 0.8),
    ("lgpl", "gnu", "www gnu org licenses lgpl", 0.8),
    ("agpl", "gnu", "www gnu org licenses agpl", 0.8),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 0.95),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented", 0.9),
    ("cc-by", "creativecommons", "creativecommons org licenses by(?: (?:nc|sa|nd))*+ [1-4] [05]", 0.9),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0", 0.95),
    ("cc-by-nc", "nc", "cc by nc(?: [1-4] [05])?", 0.85),
    ("cc-by-nd", "nd", "cc by nd(?: [1-4] [05])?", 0.85),
    ("cc-by-sa", "sa", "cc by sa(?: [1-4] [05])?", 0.85),
    ("creative-commons", "commons", "creative commons", 0.5),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", 0.7),
    ("apache", "apache", "apache license", 0.6),
    ("bsd", "bsd", "bsd license", 0.6),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.7),
    ("proprietary", "proprietary", "proprietary and confidential", 0.7),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction)", 0.5),
    ("proprietary", "permission", "may not be (?:copied|reproduced|distributed) without (?:prior )?(?:written )?permission", 0.7),
    ("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9][0-9]", 0.3),
]


@dataclass(frozen=True)
class Rule:
    """One signature. Of detections of the same words, the earlier rule counts."""

    label: str
    keyword: str
    pattern: str
    weight: float
    base: bool = False


def signature_rules() -> list[Rule]:
    """All rules, most specific first: four forms of each license (a tag with
    its identifier, a grant by identifier or name, its name), then the rest."""
    rules = []
    for label, _, _, short in LICENSES:
        rules.append(Rule(label, "spdx", f"spdx license identifier {short}", 1.0))
    for label, keyword, name, short in LICENSES:
        grant = "(?:licensed|released|distributed|available) under(?: the)?(?: terms of the)?"
        rules.append(Rule(label, keyword, f"{grant} {name}", 0.95))
        rules.append(Rule(label, "under", f"{grant} {short}(?: license)?", 0.9))
    rules += [Rule(label, keyword, name, 0.8) for label, keyword, name, _ in LICENSES]
    rules += [Rule(*signature) for signature in SIGNATURES]
    rules += [
        Rule(label, phrase.split()[-1], phrase, 0.4, base=True) for phrase, label in PHRASES.items()
    ]
    return rules


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Detections of one rule: first word, last word, and what the rule says.

    ``words`` has a blank around each word, so a word's number is the number of
    blanks before it, less one.
    """
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    none = F.array().cast("array<struct<first:int,last:int,rank:int,label:string,weight:double,base:boolean>>")

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + _blanks(pair["gap"])
        last = first + _blanks(pair["hit"])
        place = F.struct(
            first.alias("first"),
            last.alias("last"),
            rule["rank"].alias("rank"),
            rule["label"].alias("label"),
            rule["weight"].alias("weight"),
            rule["base"].alias("base"),
        )
        return F.struct(last.alias("at"), F.concat(state["out"], F.array(place)).alias("out"))

    def next_block(done: Column, block: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("out"))
        return F.concat(done, F.array(F.reduce(block, start, step)))

    def located(hits: Column) -> Column:
        gaps = F.slice(F.split(words, pattern, -1), 1, F.size(hits))
        blocks = _once(F.arrays_zip(hits.alias("hit"), gaps.alias("gap")), _in_blocks)
        start = F.array(F.struct(F.lit(-1).alias("at"), none.alias("out")))
        return F.flatten(F.transform(F.reduce(blocks, start, next_block), lambda block: block["out"]))

    return _once(
        F.regexp_extract_all(words, pattern, F.lit(0)),
        lambda hits: F.when(F.size(hits) > 0, located(hits)).otherwise(none),
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(items: Column) -> Column:
    """A filled array in pieces of ``BLOCK``. An array is copied to add an item, so long
    ones are built piece by piece."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def _outermost(places: Column) -> Column:
    """Labels and weights of the detections whose words don't lie within those of
    another one, each once.

    Sorted by first word, longest first, then by rank, a detection is inside an
    earlier one exactly if it ends no later than all of them so far.
    """
    ordered = F.array_sort(
        F.transform(
            places,
            lambda p: F.struct(p["first"], -p["last"], p["rank"], p["label"], p["weight"]),
        )
    )
    start = F.struct(
        F.lit(-1).alias("end"), F.array().cast("array<struct<label:string,weight:double>>").alias("out")
    )

    def step(state: Column, p: Column) -> Column:
        kept = F.struct(p["label"].alias("label"), p["weight"].alias("weight"))
        return F.when(
            -p["col2"] > state["end"],
            F.struct((-p["col2"]).alias("end"), F.array_union(state["out"], F.array(kept)).alias("out")),
        ).otherwise(state)

    return F.reduce(ordered, start, step)["out"]


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Find license statements in every document.

    A text's words are its runs of letters, digits and non-ASCII characters,
    with A-Z lower-cased. One pass collects the rules' keywords in a text; only
    rules whose keyword is there are tried. Of detections within the words of
    another one only the outer counts, and the earlier rule of equal ones.

    Returns doc_id, n_words, n_base (places of ``PHRASES``), first_word and
    last_word (the first and last place, by number of the starting word, else
    null), base_labels and labels (of the phrases; of phrases and detections;
    sorted, comma-separated, empty if none) and score, the confidence of the
    surest detection, 0 to 1. Null texts count as empty; repeated rows get a
    row each; other columns are ignored; an empty table gives an empty result.
    """
    rules = rules if rules is not None else signature_rules()
    table = F.array(
        *[
            F.struct(
                F.lit(r.keyword).alias("keyword"),
                F.lit(r.pattern).alias("pattern"),
                F.lit(r.label).alias("label"),
                F.lit(r.weight).alias("weight"),
                F.lit(r.base).alias("base"),
                F.lit(rank).alias("rank"),
            )
            for rank, r in enumerate(rules)
        ]
    )
    keywords = "|".join(sorted({r.keyword for r in rules}))
    keyword = f"(?i)(?<![^{GAP}])(?:{keywords})(?![^{GAP}])"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    hits = F.regexp_extract_all("text", F.lit(keyword), F.lit(0))
    words = F.regexp_replace(F.concat(F.lit(" "), "text", F.lit(" ")), f"[{GAP}]+", " ")
    phrases = F.filter("places", lambda p: p["base"])
    labels = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select(
            "doc_id",
            F.regexp_count("text", F.lit(f"[^{GAP}]+")).cast("long").alias("n_words"),
            F.array_distinct(F.transform(hits, lambda x: F.lower(x))).alias("found"),
            "text",
        )
        .withColumn("words", F.when(F.size("found") > 0, F.translate(words, upper, lower)))
        .withColumn("tried", F.filter(table, lambda r: F.array_contains(F.col("found"), r["keyword"])))
        .withColumn(
            "places",
            F.when(
                F.size("found") > 0,
                F.flatten(F.transform("tried", lambda r: _places(F.col("words"), r))),
            ).otherwise(F.array()),
        )
        .select("doc_id", "n_words", "places", phrases.alias("phrases"))
        .withColumns({"base": labels, "kept": _outermost(F.col("places"))})
        .select(
            "doc_id",
            "n_words",
            F.size("phrases").cast("long").alias("n_base"),
            F.array_min(F.transform("phrases", lambda p: p["first"])).cast("long").alias("first_word"),
            F.array_max(F.transform("phrases", lambda p: p["first"])).cast("long").alias("last_word"),
            F.array_join(F.array_sort("base"), ",").alias("base_labels"),
            F.array_join(
                F.array_sort(F.array_union("base", F.transform("kept", lambda p: p["label"]))), ","
            ).alias("labels"),
            F.coalesce(
                F.array_max(F.transform("kept", lambda p: p["weight"])), F.lit(0.0)
            ).alias("score"),
        )
    )
