"""Licence texts, recognised by the digest of their canonical form."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_TERMS_END = "END OF TERMS AND CONDITIONS"


def _whole_texts() -> dict[str, list[str]]:
    """The files of ``license_texts`` by identifier, each also without the advice that follows its terms."""
    found = {}
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            terms, end, _ = text.partition(_TERMS_END)
            found[file.name.removesuffix(".txt")] = [text, terms + end, terms] if end else [text]
    return found


#: Known texts by SPDX licence identifier: whole licences and the notices that stand for them.
KNOWN_TEXTS = {
    "MIT": [_MIT, "MIT License\n" + _MIT, "The MIT License (MIT)\n" + _MIT, "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_REST}",
            f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_REST}"],
    "0BSD": [f"{_ISC_GRANT}. {_ISC_REST}", f"BSD Zero Clause License\n{_ISC_GRANT}. {_ISC_REST}"],
    "BSD-2-Clause": ["\n".join((_BSD_GRANT, _BSD_REST)), "\n".join(("BSD 2-Clause License", _BSD_GRANT, _BSD_REST))],
    "BSD-3-Clause": ["\n".join((_BSD_GRANT, _BSD_NAMES, _BSD_REST)), "\n".join(("BSD 3-Clause License", _BSD_GRANT, _BSD_NAMES, _BSD_REST))],
    "Apache-2.0": [_APACHE_NOTICE, "Licensed under the Apache License, Version 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
for _name, _texts in _whole_texts().items():
    KNOWN_TEXTS[_name] = KNOWN_TEXTS.get(_name, []) + _texts

#: Spellings that count as the same, each with the one that is kept.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "copyright owner": "copyright holder",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "whilst": "while", "per cent": "percent",
    "https": "http", "favour": "favor", "organisation": "organization", "judgement": "judgment",
    "59 temple place suite 330 boston ma 02111 1307 usa": "51 franklin street fifth floor boston ma 02110 1301 usa",
}

#: What follows the word copyright, or a clause's (c), within licences; anything else there is a holder's name.
_OWN_WORDING = (r"(?:also|and|are|disclaimer|doctrines|holders?|if|interest|laws?|licen[sc]es?|line|notices?|of|on|or|owners?|ownership|patent"
                r"|permission|resulting|statements?|the\s+(?:library|software)|those|treaty)\b")
_OWN_CLAUSE = r"(?:representations|the\s+licen[sc]es|under\s+patent|you\s+must)\b"
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright(?=[^\p{L}\n]*(?:\(c\)|©|\d|<|\[))|copyright[ \t]+(?!" + _OWN_WORDING + r")\p{L}"
                   r"|\(c\)(?![ \t]*" + _OWN_CLAUSE + r")|©|all rights reserved)[^\n]*$")


def canonical(text: Column) -> Column:
    """The text in lower case as words between single blanks, in one spelling, without copyright lines."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT.items(), words)


def find_licenses(docs: DataFrame, known_texts: dict[str, list[str]] = KNOWN_TEXTS) -> DataFrame:
    """Adds the licence that each document's entire text is, and those that single lines of it declare.

    ``license``: the identifier of the known text with the same canonical digest, else null.
    ``notices``: those of the lines that are known texts by themselves, each once, in alphabetic
    order; empty if there are none.  Only lines that mention a licence are looked
    up, so a known notice without the word isn't found by line.  Columns of these names
    are replaced.  A null text is no licence.  Each row is judged by itself.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in known_texts.items() for text in texts]
    known = (spark.createDataFrame(rows, "license string, text string")
             .select(F.sha2(canonical(F.col("text")), 256).alias("_digest"), "license").dropDuplicates(["_digest"]))
    text = F.col("text").cast("string")
    digests = known.collect()
    known = spark.createDataFrame(digests, known.schema)  # without the texts
    by_digest = F.create_map(*(F.lit(v) for row in digests for v in (row["_digest"], row["license"])))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("(?i)licen[sc]e|CC BY"))
    named = F.transform(lines, lambda line: F.element_at(by_digest, F.sha2(canonical(line), 256)))
    notices = F.coalesce(F.sort_array(F.array_distinct(F.array_compact(named))), F.array().cast("array<string>"))
    scanned = docs.drop("license", "notices").withColumns({"_digest": F.sha2(canonical(text), 256), "notices": notices})
    # The known texts are this call's own argument, a few rows.
    return scanned.join(F.broadcast(known), "_digest", "left").select(
        *(c for c in docs.columns if c not in ("license", "notices")), "license", "notices")
