"""Licence detection for every file in a directory tree, using only built-in DataFrame functions.

Notices anywhere in a file, and whole licence files, are compared with templates by the cosine similarity of their
sparse TF-IDF vectors. A notice inside a longer passage is compared using a window of the template's size. A file that
declares no licence inherits one from the nearest ancestor directory with a licence file.

Candidate passages are selected using the templates alone: every sentence containing a keyword (no single-sentence
template can reach the threshold without one), and every span of sentences written in the templates' vocabulary.
"""

import re
import tomllib
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import is_in_values, is_true, map_lookup, alias_columns
from forecourt.llm.expressions import let
from forecourt.llm.shuffles import get_shuffle_partitions
from forecourt.operators.joins import broadcast_if_small, salted_join
from forecourt.sources.folders import staged
from forecourt.sources.readers import create_literal_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "unknown"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) "
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_SPDX_TAG_PATTERN = (
    r"spdx-license-identifier:[\s(]*([\w.-]*?\w)(?:-only|-or-later)?\.?(?![\w.-])"
)
_NEGATION_PATTERN = r"(?:\bnot|\bnever|\bno longer|n['’]t)\s+(?:\w+\s+){1,3}under\b"
# Names this short, such as MIT, are ordinary words in some languages, so on their own they do not indicate a licence.
_MAX_INCIDENTAL_WORD_LENGTH = 4
# Span thresholds: minimum words per sentence, minimum in-vocabulary fraction, and maximum gap between such sentences.
_LEAST_WORDS = 5
_LEAST_KNOWN_SHARE = 0.85
_WIDEST_GAP = 6
_LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")


@dataclass(frozen=True)
class _TemplateIndex:
    """An index of licence templates as sparse TF-IDF vectors.

    A term's IDF is based on the number of licences that use it, so boilerplate common to all notices has almost no
    weight, and out-of-vocabulary terms have the most.

    Attributes:
        licenses: The licence identifiers.
        rarity: The ``idf`` of each ``term``.
        index: Each ``template`` with its ``license``, ``length`` (L2 norm), ``is_notice`` and per-term ``unit_weight``.
        vocabulary: All words in the templates.
        cues: Keywords, at least one of which a text must contain to match a notice (a single-sentence template).
        firm: Unambiguous notice words: long words, and keywords with a digit. A short keyword only counts if one of
            these is in the same sentence.
        sizes: The word counts of the notices, keyed by first word.
    """

    licenses: list[str]
    rarity: DataFrame
    index: DataFrame
    vocabulary: list[str]
    cues: list[str]
    firm: list[str]
    sizes: dict[str, list[int]]

    @classmethod
    def of(cls, templates: DataFrame, min_similarity: float) -> Self:
        is_notice = ~F.btrim("text", F.lit(" \n")).rlike(_SENTENCE_END_PATTERN)
        distinct_templates = templates.select("license", "text").dropna().distinct()
        keyed_templates = staged(
            distinct_templates.withColumns(
                {"template": F.xxhash64("license", "text"), "is_notice": is_notice}
            )
        )
        licenses = [
            row.license
            for row in keyed_templates.select("license").distinct().collect()
        ]
        terms = staged(
            _term_frequencies(keyed_templates, "template", "license", "is_notice")
        )
        term_idf = staged(
            terms.groupBy("term").agg(
                _idf(F.count_distinct("license"), len(licenses)).alias("idf")
            )
        )
        weighted_terms = terms.join(term_idf, "term").withColumn(
            "weight", F.col("tf") * F.col("idf")
        )
        with_norms = weighted_terms.join(
            _lengths(weighted_terms, "template"), "template"
        )
        index = staged(
            with_norms.withColumn("unit_weight", F.expr("weight / length")).drop(
                "tf", "idf", "weight"
            )
        )

        vocabulary = [
            row.term for row in term_idf.filter(~F.col("term").contains(" ")).collect()
        ]
        notices = keyed_templates.filter("is_notice").select(
            _tokenize(F.lower("text")).alias("words")
        )
        notice_sizes = (
            notices.groupBy(F.get("words", 0))
            .agg(F.collect_set(F.size("words")))
            .dropna()
            .collect()
        )
        notice_terms = (
            index.filter("is_notice")
            .select("template", "term", "unit_weight")
            .collect()
        )
        keywords = _select_keywords(notice_terms, min_similarity)
        long_words = {
            term
            for _, term, _ in notice_terms
            if " " not in term and len(term) > _MAX_INCIDENTAL_WORD_LENGTH
        }
        unambiguous_words = (
            sorted(
                long_words.union(
                    keyword for keyword in keywords if not keyword.isalpha()
                )
            )
            or keywords
        )
        return cls(
            licenses,
            term_idf,
            index,
            vocabulary,
            keywords,
            unambiguous_words,
            dict(notice_sizes),
        )


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Load ``license`` and ``text`` for the full texts, headers, one-line notices and SPDX tags of common licences."""
    config = tomllib.loads(
        Path(__file__).with_suffix(".toml").read_text(encoding="utf-8")
    )
    rows = [
        {"license": identifier, "text": text}
        for identifier, entry in config["licenses"].items()
        for text in (
            f"SPDX-License-Identifier: {identifier}",
            *(
                phrasing.format(name=name)
                for name in entry.get("names", ())
                for phrasing in config["phrasings"]
            ),
            *entry.get("texts", ()),
            *_load_full_texts(identifier, entry),
        )
    ]
    return create_literal_df(spark, rows, "license string, text string")


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.65
) -> DataFrame:
    """Return ``license, similarity, origin, stated_in`` for each distinct ``doc_id`` and ``path``.

    ``origin`` is ``own``, ``inherited`` or ``none``, and ``stated_in`` is the path of the file declaring the licence.
    If a file has several notices, or a directory several licence files, the one matching the most text is used; ties go
    to the last identifier in alphabetical order. "All rights reserved" applies only if no other licence is granted.

    A file's licence is `UNKNOWN`, with a null similarity, if it grants no other licence and is a licence file matching
    no template, has an SPDX tag for a licence with no template, or negates a notice ("not licensed under ..."). Such a
    file inherits nothing, and if it is a licence file, the files below it inherit `UNKNOWN`.

    A file with null or blank text declares no licence but can inherit one. A file with a null path inherits nothing.
    Duplicate rows are collapsed, and other columns are ignored.

    Args:
        files: ``doc_id``, ``path`` (``/``-separated) and ``text``.
        templates: ``license`` and ``text``, with any number of rows per licence. Defaults to `load_standard_templates`.
        min_similarity: The minimum cosine similarity for a passage, or a window of it, to match a template.
    """
    template_index = _TemplateIndex.of(
        load_standard_templates(files.sparkSession) if templates is None else templates,
        min_similarity,
    )
    is_license_file = is_true(F.col("path").rlike(_LICENSE_FILE_PATTERN))
    # Licence files are mostly copies of a few texts, so deduplicate them before splitting them into passages.
    lowercased = files.select(
        "doc_id", "path", *alias_columns(text=F.lower("text"), is_whole=is_license_file)
    )
    passages = _extract_passages(F.col("text"), template_index)
    full_text = F.when(F.col("text").rlike(r"\S"), F.array("text"))
    file_passages = staged(
        lowercased.withColumn(
            "text",
            F.explode_outer(F.when(F.col("is_whole"), full_text).otherwise(passages)),
        ).withColumn(
            "passage",
            F.concat(
                F.unhex(F.sha2("text", 256)),
                F.col("is_whole").cast("string").cast("binary"),
            ),
        )
    )
    distinct_passages = (
        file_passages.select("passage", "is_whole", "text").dropna().distinct()
    )
    chunk_texts = F.concat(
        F.array("text"), F.when(F.col("is_whole"), passages).otherwise(F.array())
    )
    chunks = distinct_passages.repartition(
        get_shuffle_partitions(files), "passage"
    ).withColumn("text", F.explode(chunk_texts))
    file_matches = staged(
        salted_join(
            file_passages.drop("text"),
            _match_passages(chunks, template_index, min_similarity),
            "passage",
            spread_by="path",
        )
        .groupBy("doc_id", "path")
        .agg(F.max(F.col("match").withField("stated_in", F.col("path"))).alias("own"))
        .withColumn("directory", F.regexp_extract("path", r"(?s)^.*/", 0))
    )
    inherited = _resolve_inherited_licenses(
        file_matches.select("directory").dropna().distinct(),
        file_matches.filter(is_license_file),
    )
    effective_match = F.coalesce("own", "inherited")
    return salted_join(file_matches, inherited, "directory", spread_by="doc_id").select(
        "doc_id",
        "path",
        effective_match["license"].alias("license"),
        effective_match["similarity"].alias("similarity"),
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("origin"),
        effective_match["stated_in"].alias("stated_in"),
    )


def _load_full_texts(identifier: str, entry: dict) -> list[str]:
    """Load a licence's full text, or derive it from a similar licence by replacing the titles.

    If it supplements another licence, also return a version with that licence's text appended.
    """

    def read_license_text(name: str) -> str:
        return (_LICENSE_TEXTS_DIR / f"{name}.txt").read_text(encoding="utf-8")

    if (_LICENSE_TEXTS_DIR / f"{identifier}.txt").exists():
        text = read_license_text(identifier)
    elif "like" in entry:
        replacements = {old.lower(): new for old, new in entry["renamed"].items()}
        title_pattern = re.compile(
            "|".join(r"\s+".join(map(re.escape, old.split())) for old in replacements),
            re.IGNORECASE,
        )
        text = title_pattern.sub(
            lambda match: replacements[" ".join(match[0].lower().split())],
            read_license_text(entry["like"]),
        )
    else:
        return []
    return (
        [text, f"{text}\n{read_license_text(entry['supplements'])}"]
        if "supplements" in entry
        else [text]
    )


def _select_keywords(
    notice_terms: list[tuple[int, str, float]], min_similarity: float
) -> list[str]:
    """Greedily select each notice's highest-weighted words until its keyword-free terms cannot reach the threshold."""
    weights_by_template = defaultdict(dict)
    keywords = set()
    for template, term, weight in sorted(notice_terms):
        weights_by_template[template][term] = weight
    for weights in weights_by_template.values():
        words = sorted((term for term in weights if " " not in term), key=weights.get)
        while (
            sum(
                weights[term] ** 2
                for term in weights
                if keywords.isdisjoint(term.split())
            )
            >= min_similarity**2
            > 0
        ):
            keywords.add(words.pop())
    return sorted(keywords)


def _extract_passages(lowercase_text: Column, template_index: _TemplateIndex) -> Column:
    """Extract each sentence with a keyword or SPDX tag, and each span of sentences in the templates' vocabulary."""

    def flag_sentence(words: Column) -> Column:
        num_known_words = F.size(
            F.filter(words, lambda word: word.isin(template_index.vocabulary))
        )
        is_in_vocabulary = (F.size(words) >= _LEAST_WORDS) & (
            num_known_words >= _LEAST_KNOWN_SHARE * F.size(words)
        )
        has_keyword = F.exists(
            words, lambda word: word.isin("spdx", *template_index.cues)
        )
        has_unambiguous_word = F.exists(
            words, lambda word: word.isin("spdx", *template_index.firm)
        )
        return F.struct(
            *alias_columns(
                is_worded=is_in_vocabulary, is_cued=has_keyword & has_unambiguous_word
            )
        )

    def build_spans(sentences: Column, positions: Column) -> Column:
        def is_boundary(pos: Column, neighbour_index: Column) -> Column:
            return F.coalesce(
                F.abs(pos - F.get(positions, neighbour_index)) > _WIDEST_GAP,
                F.lit(True),
            )

        def join_span(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(sentences, start + 1, end - start + 1), " ")

        starts = F.filter(positions, lambda pos, i: is_boundary(pos, i - 1))
        return F.zip_with(
            starts,
            F.filter(positions, lambda pos, i: is_boundary(pos, i + 1)),
            join_span,
        )

    def select_passages(sentences: Column, flags: Column) -> Column:
        in_vocabulary_positions = F.array_compact(
            F.transform(flags, lambda flag, pos: F.when(flag["is_worded"], pos))
        )
        keyword_sentences = F.filter(sentences, lambda _, pos: flags[pos]["is_cued"])
        return F.array_union(
            keyword_sentences,
            let(
                in_vocabulary_positions,
                lambda positions: build_spans(sentences, positions),
            ),
        )

    def extract_from_sentences(sentences: Column) -> Column:
        flags = F.transform(
            sentences, lambda sentence: let(_tokenize(sentence), flag_sentence)
        )
        return let(flags, lambda flags: select_passages(sentences, flags))

    return let(
        F.filter(
            F.split(lowercase_text, _SENTENCE_END_PATTERN),
            lambda sentence: sentence.rlike(_TERM_PATTERN),
        ),
        extract_from_sentences,
    )


def _tokenize(lowercase_text: Column) -> Column:
    """Split lowercase text into words and numbers, normalising "licence" to "license"."""
    return F.regexp_extract_all(
        F.replace(lowercase_text, F.lit("licenc"), F.lit("licens")),
        F.lit(_TERM_PATTERN),
        0,
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the sublinear term frequency, ``tf``, of each unigram and bigram."""

    def with_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, pos: F.concat(word, F.lit(" "), F.get(words, pos + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = texts.select(
        *key_cols,
        F.explode(let(_tokenize(F.lower("text")), with_bigrams)).alias("term"),
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _idf(doc_freq: Column, num_licenses: int) -> Column:
    return F.log((num_licenses + 1) / (doc_freq + 0.5))


def _lengths(weighted_terms: DataFrame, key_col: str) -> DataFrame:
    return weighted_terms.groupBy(key_col).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )


def _notice_windows(words: Column, template_index: _TemplateIndex) -> Column:
    """Return every window of words with the same first word and word count as a notice template.

    Requiring the first word keeps a bare licence name, as in a comparison of licences, from matching as a notice.
    """

    def windows_starting_at(word: Column, pos: Column) -> Column:
        window_sizes = map_lookup(word, template_index.sizes, "array<int>")
        return F.transform(
            window_sizes, lambda size: F.array_join(F.slice(words, pos + 1, size), " ")
        )

    return F.flatten(F.array_compact(F.transform(words, windows_starting_at)))


def _match_passages(
    chunks: DataFrame, template_index: _TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return the ``match`` of each ``passage`` that has one, as a struct that sorts by precedence.

    A passage takes the best match among its parts (its chunks and their windows), so that names and other words around
    a notice do not mask it.
    """
    has_unknown_spdx_tag = ~is_in_values(
        F.regexp_extract("text", _SPDX_TAG_PATTERN, 1),
        ["", *map(str.lower, template_index.licenses)],
        "string",
    )
    flags = {
        "disowns": has_unknown_spdx_tag | F.col("text").rlike(_NEGATION_PATTERN),
        "states_terms": has_unknown_spdx_tag | F.col("is_whole"),
    }
    with_windows = F.array_union(
        F.array("text"),
        let(
            _tokenize(F.col("text")),
            lambda words: _notice_windows(words, template_index),
        ),
    )
    exploded = chunks.withColumns(flags).withColumn("text", F.explode(with_windows))
    parts = staged(exploded.withColumn("part", F.unhex(F.sha2("text", 256))))
    best_matches = _match_templates(
        parts.select("part", "text").distinct(), template_index, min_similarity
    )

    def build_match(
        grants: Column, evidence: Column, license: Column, similarity: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                grants=grants, evidence=evidence, license=license, similarity=similarity
            )
        )

    license = F.col("best.license")
    similarity = F.col("best.similarity")
    template_match = build_match(
        license != ALL_RIGHTS_RESERVED,
        F.round(similarity * F.col("best.length"), 6),
        license,
        similarity,
    )
    unknown_match = build_match(
        F.lit(False), F.lit(0.0), F.lit(UNKNOWN), F.lit(None).cast("double")
    )
    part_match = (
        F.when(F.isnull("best"), F.when(F.col("states_terms"), unknown_match))
        .when(F.col("disowns") & F.col("best.is_notice"), unknown_match)
        .otherwise(template_match)
    )
    matched = salted_join(
        parts.drop("text"), best_matches, "part", spread_by="passage"
    ).withColumn("match", part_match)
    return staged(
        matched.dropna(subset="match")
        .groupBy("passage")
        .agg(F.max("match").alias("match"))
    )


def _match_templates(
    parts: DataFrame, template_index: _TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return the ``best`` cosine similarity and its template's metadata for each ``part`` reaching the threshold."""
    weight = F.col("tf") * F.coalesce(
        "idf", _idf(F.lit(0), len(template_index.licenses))
    )
    terms = _term_frequencies(parts, "part").join(
        broadcast_if_small(template_index.rarity), "term", "left"
    )
    weighted_terms = staged(terms.select("part", "term", weight.alias("weight")))
    dot_products = (
        weighted_terms.join(broadcast_if_small(template_index.index), "term")
        .groupBy("part", "template", "license", "length", "is_notice")
        .agg(
            F.sum(F.col("weight") * F.col("unit_weight")).alias("product"),
            F.sum(F.col("unit_weight") * F.col("unit_weight")).alias("shared"),
        )
        # The norm of the template's shared terms is an upper bound on the cosine, which prunes nearly all pairs.
        .filter(F.round(F.sqrt("shared"), 6) >= min_similarity)
    )
    with_norms = dot_products.join(
        _lengths(weighted_terms, "part").withColumnRenamed("length", "own_length"),
        "part",
    )
    similarities = with_norms.withColumn(
        "similarity", F.round(F.col("product") / F.col("own_length"), 6)
    )
    best_match = F.max(F.struct("similarity", "license", "length", "is_notice")).alias(
        "best"
    )
    return staged(
        similarities.filter(F.col("similarity") >= min_similarity)
        .groupBy("part")
        .agg(best_match)
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the ``inherited`` match for each ``directory`` (a path with a trailing slash, or empty for the root)."""
    matched_files = license_files.dropna(subset="own")
    directory_licenses = matched_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(F.max("own").alias("own"))
    depth = F.explode(F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/"))))
    path_prefix = F.concat(
        F.call_function(
            "substring_index", F.col("directory"), F.lit("/"), F.col("depth")
        ),
        F.lit("/"),
    )
    ancestor = F.when(F.col("depth") > 0, path_prefix).otherwise("")
    ancestors = directories.withColumn("depth", depth).withColumn("ancestor", ancestor)
    licensed_ancestors = salted_join(
        ancestors, directory_licenses, "ancestor", "inner", spread_by="directory"
    )
    return licensed_ancestors.groupBy("directory").agg(
        F.max_by("own", "depth").alias("inherited")
    )
