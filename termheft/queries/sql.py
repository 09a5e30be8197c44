"""Shared SQL fragments for the DuckDB reference queries that validate the Spark results.

The reference queries are deliberately naive and ignore scalability, so that they share no
optimizations with the Spark code under test.
"""

from termheft.functions.text import STOPWORDS

IS_STOPWORD = f"term IN {STOPWORDS}"
IS_TERM = f"NOT {IS_STOPWORD}"

INTEGER = "[+-]?[0-9]{1,18}"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def day_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def tokenize_sql(text: str) -> str:
    """Build a SQL expression that splits `text` into lowercase alphanumeric tokens.

    U+0130 (dotted capital I) is replaced first because DuckDB lowercases it without the
    combining dot that ends the token in Spark.
    """
    return f"regexp_extract_all(lower(replace({text}, 'İ', 'i ')), '[a-z0-9]+')"


LINES = "SELECT doc_id, line AS text FROM corpus_lines"
CORPUS_LINES = "SELECT corpus, doc_id, line AS text FROM corpus_lines"
DOCUMENTS = "SELECT doc_id, text FROM documents"
ARRIVALS = f"SELECT DISTINCT *, {day_sql('arrived_at')} AS day FROM arrivals"
LATEST_CHANGES = """
    SELECT * FROM doc_changes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1"""
CHANGED_LINES = f"""
    {LINES} WHERE doc_id NOT IN (SELECT doc_id FROM doc_changes)
    UNION ALL SELECT doc_id, text FROM ({LATEST_CHANGES}) WHERE NOT removed"""


def occurrences_sql(docs: str = LINES, keep: str = IS_TERM) -> str:
    """Build SQL that returns one row per term occurrence matching the `keep` predicate."""
    tokens = (
        f"SELECT * EXCLUDE (text), unnest({tokenize_sql('text')}) AS term FROM ({docs})"
    )
    return f"SELECT * FROM ({tokens}) WHERE {keep}"


def weigh(occurrences: str, per: str = "NULL") -> str:
    """Build SQL that aggregates term occurrences into TF-IDF statistics per document and term."""
    return f"""
    SELECT *, ln(n_docs / mass) AS idf, tf * ln(n_docs / mass) AS tfidf FROM (
        SELECT *,
            count(*) OVER same_term AS df,
            CAST(sum(f) OVER same_term AS BIGINT) AS cf,
            sum(tf) OVER same_term AS mass,
            count(DISTINCT doc_id) OVER (PARTITION BY {per}) AS n_docs
        FROM (
            SELECT *,
                CAST(sum(f) OVER same_doc AS BIGINT) AS total, f / sum(f) OVER same_doc AS tf
            FROM (SELECT *, count(*) AS f FROM ({occurrences}) GROUP BY ALL)
            WINDOW same_doc AS (PARTITION BY {per}, doc_id))
        WINDOW same_term AS (PARTITION BY {per}, term))"""


def cells(docs: str = LINES, keep: str = IS_TERM, per: str = "NULL") -> str:
    return weigh(occurrences_sql(docs, keep), per)


def top_k_sql(
    subquery: str, k: int, per: str, order_by: str, rank_col: str = "rank"
) -> str:
    """Build SQL that returns the top `k` rows of each group, ranked from 1."""
    rank_expr = (
        f"CAST(row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) AS INTEGER)"
    )
    return f'SELECT *, {rank_expr} AS "{rank_col}" FROM ({subquery}) QUALIFY "{rank_col}" <= {k}'


def most_frequent_sql(subquery: str) -> str:
    return top_k_sql(subquery, 5, "doc_id", "f DESC, term")


def keywords(subquery: str) -> str:
    return top_k_sql(subquery, 5, "doc_id", "round(tfidf, 9) DESC, term")


def split_lines_sql(table: str) -> str:
    """Build SQL that trims each stored line and splits it on tabs into a `fields` array."""
    trimmed = (
        r"regexp_replace(coalesce(line, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )
    return f"SELECT *, string_split({trimmed}, chr(9)) AS fields FROM {table}"


def is_parsable_sql(pattern: str) -> str:
    is_finite = "isfinite(try_cast(fields[-1] AS DOUBLE))"
    return f"coalesce(regexp_full_match(fields[-1], {pattern}) AND {is_finite}, false)"


def stored_relation_sql(table: str, prefixes: str, *columns: str) -> str:
    """Build SQL that parses valid lines from files whose names start with one of the `a|b` prefixes."""
    pattern, value_type = (
        (INTEGER, "BIGINT") if columns[-1] in ("f", "total") else (DECIMAL, "DOUBLE")
    )
    key_exprs = ", ".join(
        f"fields[{i}] AS {column}" for i, column in enumerate(columns[:-1], 1)
    )
    pattern_literal = f"'{pattern}'"
    return f"""
    SELECT file_name, byte_offset, {key_exprs}, try_cast(fields[-1] AS {value_type}) AS {columns[-1]}
    FROM ({split_lines_sql(table)})
    WHERE regexp_matches(file_name, '^({prefixes})')
        AND len(fields) = {len(columns)} AND {is_parsable_sql(pattern_literal)}"""


CELLS = cells()
ARRIVAL_CELLS = cells(ARRIVALS)
KEYWORDS = keywords(CELLS)
VECTORS = f"""
    SELECT *, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS weight
    FROM ({CELLS}) WHERE tfidf > 0"""
SEARCH_TERMS = f"SELECT DISTINCT * FROM ({occurrences_sql('SELECT search_id, text FROM searches')})"

STORED_COUNTS = stored_relation_sql("count_lines", "tfraw", "term", "doc_id", "f")
STORED_TOTALS = stored_relation_sql("count_lines", "doctotal", "doc_id", "total")
STORED_TF = stored_relation_sql("tf_lines", "part-", "term", "doc_id", "tf")
STORED_IDF = stored_relation_sql("idf_lines", "part-", "term", "idf")
STORED_SCORES = stored_relation_sql("score_lines", "part-", "doc_id", "term", "tfidf")
SAVED_WEIGHTS = f"""
    SELECT term, idf AS saved_idf
    FROM ({top_k_sql(STORED_IDF, 1, "term", "file_name DESC, byte_offset DESC")})"""
