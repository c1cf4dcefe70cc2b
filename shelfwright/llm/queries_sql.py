"""Naive DuckDB SQL reference queries for the corpus jobs, covering the model-independent parts of their output."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _shingles_sql(table: str, key: str, narrowest: int = 5) -> str:
    return rf"""
        SELECT DISTINCT {key},
               unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, greatest(len(w) - n + 2, 2))]) AS shingle
        FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w FROM {table}),
             range({narrowest}, 6) AS widths(n)
        WHERE len(w) > 0"""


_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x20\x09-\x0D]+')"

CONTAMINATED_DOCUMENTS = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_shingles_sql("benchmark", "item_id")})
    ), contained AS (
        SELECT doc_id, item_id, count(*) / size AS share
        FROM items JOIN ({_shingles_sql("documents", "doc_id", narrowest=1)}) USING (shingle)
        GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size
    )
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
           first(item_id ORDER BY share DESC, item_id) AS item_id
    FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id"""

TEXTS_WITHOUT_BOILERPLATE = """
    WITH lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM (
            SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
        )
    ), marked AS (
        SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 5 AS goes FROM lines
    )
    SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
           if(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''), NULL) AS text
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
    FROM (SELECT doc_id, {_ascii_lower_sql("text")} AS normal FROM documents)
    WINDOW copies AS (PARTITION BY normal)"""

SOURCE_SIZES = f"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)"""

MANUAL_URL_RULES = f"""
    SELECT *, CASE WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
                   WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
                   WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
                   WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
    FROM (
        SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )"""
