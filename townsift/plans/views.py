"""SQL definitions of the staging models, published as catalog views.

Only a SQL-defined view is re-resolved on every read and persists across sessions. Builds use the
functions in :mod:`townsift.plans.spend`, which return the same rows.

Each city name is indexed by an anchor: a literal substring that any matching address must contain. For a
plain name this is the whole line; for a wildcard name it is the most selective prefix or suffix of a literal
run. Only the candidate anchors (probes) extracted from an address are looked up, so the cost per address is
independent of the size of the city list.
"""

from functools import reduce

from pyspark.sql import DataFrame

from townsift.functions.amounts import AMOUNT_TYPE, EXPONENT_NUMBER, PLAIN_NUMBER
from townsift.functions.text import (
    LINE_START,
    OTHER,
    SPECIAL_CHAR_PATTERN,
    WILDCARD_REGEX_TEMPLATE,
    WILDCARD_REWRITES,
)
from townsift.operators.lookup import ANCHOR_FORMS, ANCHOR_WIDTHS, LITERAL_RUN_PATTERN
from townsift.plans.spend import COUNTRY_HEADINGS

MAX_LIST_BYTES = 4 * 1024**2
MAX_FILTER_WORDS = 2 * 1024**2
NUM_SALTS = 1_024

STAGED_CITIES_SQL = f"""
SELECT trim(upper(replace(city, '*'))) AS city
FROM {{raw_cities}}
WHERE city NOT IN {COUNTRY_HEADINGS}
"""

# Minimum size counted per name, so that the byte limit also caps the number of names.
_LEAST_NAME_BYTES = 16

# These settings keep the Bloom filter's false positive rate below 1%.
_NAMES_PER_WORD = 4
_BITS_PER_ANCHOR = 3

_LINE_AS_REGEX_SQL = reduce(
    lambda sql, rewrite: "regexp_replace({}, r'{}', r'{}')".format(sql, *rewrite),
    WILDCARD_REWRITES,
    "line",
)
_ANCHOR_WIDTH_SQL = " ".join(
    f"WHEN length(run) >= {width} THEN {width}" for width in ANCHOR_WIDTHS
)
_ANCHOR_FORM_SQL = " ".join(
    rf"WHEN anchor RLIKE r'(?s)\A{form}\z' THEN {2**bit}"
    for bit, form in enumerate(ANCHOR_FORMS)
)

# CTEs that build one lookup entry per distinct row of ``names``. Plain names have a null pattern and form 0.
_ENTRIES_SQL = rf"""
runs AS (
    SELECT city, pattern, regexp_replace(escaped, r'(?s)\\(.)', '$1') AS run
    FROM (
        SELECT city, concat('\n', city, ',') AS line,
            if(city RLIKE r'{SPECIAL_CHAR_PATTERN}', format_string(r'{WILDCARD_REGEX_TEMPLATE}', {_LINE_AS_REGEX_SQL}), NULL) AS pattern
        FROM names
    )
    LATERAL VIEW explode(regexp_extract_all(line, r'{LITERAL_RUN_PATTERN}', 0)) AS escaped
), choices AS (
    SELECT city, pattern, anchor, CASE WHEN pattern IS NULL THEN 0 {_ANCHOR_FORM_SQL} END AS form,
        count(*) OVER (PARTITION BY anchor) AS sharers
    FROM (SELECT *, CASE WHEN pattern IS NULL THEN length(run) {_ANCHOR_WIDTH_SQL} END AS width FROM runs)
    LATERAL VIEW explode(array_distinct(array(left(run, width), right(run, width)))) AS anchor
), entries AS (
    SELECT city, pattern, best.anchor, best.form FROM (
        SELECT city, pattern, min(struct(length(anchor) = 1, sharers, form, anchor)) AS best FROM choices GROUP BY ALL
    )
)"""

_COLUMNS_SQL = rf"""
    company_id,
    upper(address) AS address,
    try_cast(CASE
        WHEN total_spend RLIKE r'{PLAIN_NUMBER}' THEN total_spend
        WHEN total_spend NOT RLIKE r'{EXPONENT_NUMBER}' THEN NULL
        WHEN abs(try_cast(total_spend AS DOUBLE)) < 1e-{AMOUNT_TYPE.scale + 1} THEN '0'
        WHEN abs(try_cast(total_spend AS DOUBLE)) <= 1e{AMOUNT_TYPE.precision} THEN total_spend
    END AS {AMOUNT_TYPE.simpleString()}) AS total_spend"""


def build_staged_addresses_sql(staged_cities: DataFrame) -> str:
    """Build the staged addresses SQL, choosing the lookup strategy from the current size of the city list.

    The hash lookup is used only if the list could double and still fit, since the view also reads later loads.
    """
    (size_bytes,) = staged_cities.sparkSession.sql(
        _build_list_size_sql(), stg_cities=staged_cities
    ).first()
    return (
        build_hash_lookup_sql()
        if 2 * size_bytes <= MAX_LIST_BYTES
        else build_shuffle_join_sql()
    )


def build_hash_lookup_sql() -> str:
    """Return view SQL that builds a city hash table on each read and scans the addresses once without shuffling them.

    If the list exceeds ``MAX_LIST_BYTES``, the read fails before collecting it. The hash table column is
    referenced only once, as a lambda argument, so that Spark inlines it instead of copying it into every row.
    """
    return f"""
WITH names AS (
    SELECT DISTINCT city FROM (
        SELECT /*+ COALESCE(1) */ city
        FROM {{stg_cities}}
        WHERE assert_true(
            ({_build_list_size_sql()}) <= {MAX_LIST_BYTES},
            'the city list has outgrown this view; publish it again') IS NULL
    )
), {_ENTRIES_SQL}, numbered AS (
    SELECT *, pmod(hash(anchor), count(*) OVER ()) AS home, row_number() OVER (ORDER BY city) - 1L AS number
    FROM entries
), buckets AS (
    -- Each entry also opens the bucket of its own number, so that the buckets have no gaps.
    SELECT bucket, collect_list(entry) AS entries, bit_or(form) AS forms
    FROM numbered
    LATERAL VIEW stack(2, home, struct(anchor, city, pattern), number, NULL) AS bucket, entry
    GROUP BY bucket
), hash_table AS (
    SELECT sort_array(collect_list(struct(bucket, entries))).entries AS buckets, bit_or(forms) AS forms
    FROM buckets
    HAVING count(*) > 0
)
SELECT {_COLUMNS_SQL},
    nvl(transform(array(city_list), hashed ->
        array_max(transform({_probes("hashed.forms")}, probe ->
            array_max(filter(hashed.buckets[pmod(hash(probe), array_size(hashed.buckets))], entry ->
                entry.anchor = probe AND (entry.pattern IS NULL OR raw.address RLIKE entry.pattern)
            ).city)
        ))
    )[0], '{OTHER}') AS city
FROM (
    SELECT company_id, address, total_spend, (SELECT struct(buckets, forms) FROM hash_table) AS city_list
    FROM {{raw_addresses}}
) AS raw
WHERE address IS NOT NULL
"""


def build_shuffle_join_sql() -> str:
    """Return view SQL for a city list of any size, shuffling each row once and looking up each distinct address once.

    An address has many probes, and each would carry a copy of it into the join. A Bloom filter on the anchors drops
    nearly all non-matching probes during the scan. Like the table in the hash lookup, it is referenced only once.
    The outer explode stops Spark from extracting the probes a second time to check for an empty array.

    Rows are salted by Parquet file name and row index, which distinguish duplicate rows and are stable across both
    scans. The matched city is replicated only to the salts that occur, so rare addresses add no extra copies.
    """
    word_sql = (
        f"bloom.words[{_build_bloom_word_sql('probe', 'array_size(bloom.words)')}]"
    )
    might_contain_sql = " AND ".join(
        f"bit_get({word_sql}, {bit}) = 1" for bit in _build_bloom_bits_sql("probe")
    )
    return f"""
WITH names AS (
    SELECT DISTINCT city FROM {{stg_cities}}
), {_ENTRIES_SQL}, {_build_bloom_filter_sql()}, salted AS (
    SELECT company_id, address, total_spend, pmod(hash(_metadata.file_name, _metadata.row_index), {NUM_SALTS}) AS salt
    FROM {{raw_addresses}}
    WHERE address IS NOT NULL
), sifted AS (
    SELECT address, salt,
        transform(array(city_list), bloom -> filter({_probes("bloom.forms")}, probe -> {might_contain_sql}))[0] AS anchors
    FROM (SELECT *, (SELECT struct(words, forms) FROM anchor_filter) AS city_list FROM salted) AS raw
), probes AS (
    SELECT address, anchor, collect_set(salt) AS salts
    FROM sifted
    LATERAL VIEW OUTER explode(anchors) AS anchor
    WHERE anchor IS NOT NULL
    GROUP BY address, anchor
), matches AS (
    SELECT address, salt, max(city) AS city
    FROM (
        SELECT address, explode(salts) AS salt, city
        FROM probes JOIN entries USING (anchor)
        WHERE pattern IS NULL OR address RLIKE pattern
    )
    GROUP BY address, salt
)
SELECT {_COLUMNS_SQL}, nvl(city, '{OTHER}') AS city
FROM salted LEFT JOIN matches USING (address, salt)
"""


def _build_bloom_filter_sql() -> str:
    """Build CTEs that aggregate ``entries`` into one row with the anchors' Bloom filter ``words`` and ``forms`` bitmask.

    The filter grows with the list up to ``MAX_FILTER_WORDS``. Beyond that, false positives rise but results are unchanged.
    """
    mask_sql = " | ".join(
        f"shiftleft(1L, {bit})" for bit in _build_bloom_bits_sql("anchor")
    )
    return f"""
filter_size AS (
    SELECT int(least(count(*) div {_NAMES_PER_WORD} + 1, {MAX_FILTER_WORDS})) AS size FROM {{stg_cities}}
), filter_words AS (
    SELECT word, bit_or(mask) AS bits, bit_or(form) AS forms
    FROM (
        SELECT {_build_bloom_word_sql("anchor", "(SELECT size FROM filter_size)")} AS word, {mask_sql} AS mask, form FROM entries
        UNION ALL
        SELECT explode(sequence(0, size - 1)), 0L, 0 FROM filter_size
    )
    GROUP BY word
), anchor_filter AS (
    SELECT sort_array(collect_list(struct(word, bits))).bits AS words, bit_or(forms) AS forms FROM filter_words
)"""


def _build_bloom_word_sql(anchor: str, words: str) -> str:
    """Build SQL for the index of the 64-bit Bloom filter word that an anchor hashes to."""
    return f"pmod(hash({anchor}), {words})"


def _build_bloom_bits_sql(anchor: str) -> list[str]:
    """Build SQL for each bit position that an anchor sets in its Bloom filter word."""
    return [f"hash({anchor}, {seed}) & 63" for seed in range(_BITS_PER_ANCHOR)]


def _build_list_size_sql() -> str:
    """Build SQL that sums the city list's bytes in a single task, stopping once the limit is certain to be exceeded."""
    row_limit = max(MAX_LIST_BYTES // _LEAST_NAME_BYTES, 0) + 1
    names_sql = f"SELECT /*+ COALESCE(1) */ city FROM {{stg_cities}} LIMIT {row_limit}"
    return f"SELECT nvl(sum(greatest(octet_length(city), {_LEAST_NAME_BYTES})), 0) FROM ({names_sql})"


def _probes(forms_mask: str) -> str:
    """Build SQL for the probes of ``raw.address``: lines up to their first comma, and substrings of each enabled form."""
    substring_exprs = (
        f"if({forms_mask} & {2**bit} > 0, regexp_extract_all(raw.address, r'(?s)(?=({form}))', 1), array())"
        for bit, form in enumerate(ANCHOR_FORMS)
    )
    return f"array_distinct(concat(regexp_extract_all(raw.address, r'{LINE_START}', 0), {', '.join(substring_exprs)}))"
