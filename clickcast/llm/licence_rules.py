"""Licences named or granted in texts, found by the sentences that make them up.

A text is lower-cased and loses its punctuation, except for points inside versions and addresses.
Known sentences get identifiers wherever they stand, the longest first, and the identifiers of a text, in order, are matched against licence rules: the longest
and most specific sequences come first, and what one rule has used no later rule sees. Everything is
a projection of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.sources.tables import read_table

# Sentences of public licences and the usual ways of naming one, as they read after normalising.
SENTENCES = {
    "apache-name": ["under the apache license version 2.0", "under the apache license 2.0", "under the apache 2.0 license",
                    "under the terms of the apache license version 2.0"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-obtain": ["you may obtain a copy of the license at http www.apache.org licenses license 2.0",
                      "you may obtain a copy of the license at https www.apache.org licenses license 2.0"],
    "mit-name": ["under the mit license", "under the terms of the mit license", "under mit license", "license mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                  "copies"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-endorse": ["nor the names of its contributors may be used to endorse or promote products derived from this "
                    "software without specific prior written permission"],
    "bsd-2-name": ["under the bsd 2 clause license", "under the simplified bsd license"],
    "bsd-3-name": ["under the bsd 3 clause license", "under the new bsd license"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial "
                   "applications and to alter it and redistribute it freely"],
    "mpl-2-name": ["subject to the terms of the mozilla public license v 2.0", "under the mozilla public license 2.0",
                   "under the mozilla public license version 2.0"],
    "epl-2-name": ["under the terms of the eclipse public license 2.0", "under the terms of the eclipse public license v 2.0"],
    "boost-name": ["under the boost software license version 1.0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc0-name": ["licensed under cc0 1.0", "under the creative commons cc0 1.0 universal public domain dedication"],
    "cc-by-nc-name": ["licensed under cc by nc 4.0", "under a creative commons attribution noncommercial 4.0 "
                      "international license"],
    "cc-by-name": ["licensed under cc by 4.0", "under a creative commons attribution 4.0 international license"],
    "cc-by-sa-name": ["licensed under cc by sa 4.0", "under a creative commons attribution sharealike 4.0 international license"],
}
# A licence and the sentences, in order, that stand for it. Earlier rules win.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-name", "apache-comply", "apache-obtain"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-comply", "apache-obtain"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("EPL-2.0", ["epl-2-name"]),
    ("BSL-1.0", ["boost-name"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-name"]),
]
# The GNU licences share their wording; each version is granted alone or with all later ones.
for _short, _kind, _versions in (("GPL", "", "23"), ("LGPL", "lesser ", ["2.1", "3"]), ("AGPL", "affero ", "3")):
    for _v in _versions:
        _name, _id = f"gnu {_kind}general public license", f"{_short.lower()}-{_v}"
        _licence = f"{_short}-{_v if '.' in _v else _v + '.0'}"
        _free = f"{_name} as published by the free software foundation"
        SENTENCES[f"{_id}-later"] = [f"{_free} either version {_v} of the license or at your option any later version",
                                     f"under the {_name} version {_v} or later", f"under the {_name} v{_v} or later"]
        SENTENCES[f"{_id}-name"] = [f"under the {_name} version {_v}", f"under the {_name} v{_v}", f"{_free} version {_v}",
                                    f"under the terms of the {_name} version {_v}"]
        RULES += [(f"{_licence}-or-later", [f"{_id}-later"]), (f"{_licence}-only", [f"{_id}-name"])]
RULES += [
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
]
# Source files often name a licence by its identifier alone.
for _licence in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"tag-{_licence}"] = [f"license identifier {_licence.lower().replace('-', ' ')}"]
    RULES.append((_licence, [f"tag-{_licence}"]))
# Each known sentence holds one of these, so texts without them are not searched.
CUES = ["licen[sc]e", "permi", "redistribut", "copyright", "public domain"]


def _sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of ``text``, in order. Other words may stand before and after
    a sentence, as headings, addresses and remarks often run into it."""
    # Two steps, as a repeated choice of patterns overflows the stack on long runs of punctuation.
    flat = F.regexp_replace(F.lower(text), r"\.(?![\p{L}\p{N}])", " ")
    flat = F.regexp_replace(flat, r"[^\p{L}\p{N}.]+", " ")
    known = {t: i for i, ts in SENTENCES.items() for t in ts}
    any_of = "|".join(t.replace(".", r"\.") for t in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(flat, F.lit(rf"(?<![\p{{L}}\p{{N}}.])(?:{any_of})(?!\.?[\p{{L}}\p{{N}}])"), F.lit(0))
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(found, lambda t: F.element_at(names, t))


def _licences(ids: Column) -> Column:
    """Apply the rules in order to the identifiers; each rule uses up the sentences it matches."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(seq) + " ").alias("seq")) for name, seq in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["seq"])
        return F.struct(F.when(hit, F.replace(state["rest"], rule["seq"], F.lit(" | "))).otherwise(state["rest"]).alias("rest"),
                        F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))

    return F.aggregate(rules, start, apply, lambda state: F.array_distinct(state["found"]))


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, licences, sentences`` for every row of ``docs``.

    ``licences`` are the names of the rules that match, each once, and ``sentences`` the identifiers
    found, in text order. Both are empty for null and empty texts and for texts without a known
    sentence. Rows are neither added nor dropped, and other columns are ignored.
    """
    none = F.array().cast("array<string>")
    cued = F.col("text").rlike("(?i)" + "|".join(CUES))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select(
        "id", F.when(cued, _sentence_ids(F.col("text"))).otherwise(none).alias("sentences"))
    return found.select(F.col("id").alias(id_column),
                        F.when(F.size("sentences") > 0, _licences(F.col("sentences"))).otherwise(none).alias("licences"),
                        "sentences")


def document_licences(spark: SparkSession, table_dir: str) -> DataFrame:
    """The licences that each document names, for leaving out what may not be used."""
    return find_licences(read_table(spark, table_dir, "documents"))
