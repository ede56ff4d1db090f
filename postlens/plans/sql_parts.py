"""Shared common table expressions (CTEs) used to build the reports' SQL queries.

Each source defines a ``post`` CTE with a unique ``pid``; downstream CTEs refer to it by name.
"""

NOT_SPACE = r"[^\t-\r\x{85}\pZ]"


def floored(time_expr: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch({time_expr}) / {seconds}) * {seconds})"


def window_cte(
    name: str, source: str, length: int, slide: int, ts_col: str = "received_at"
) -> str:
    """Build a CTE ``name`` with one row per ``source`` row and sliding ``window_start``."""
    return f"""{name} AS NOT MATERIALIZED (
        SELECT {source}.*,
            to_timestamp(floor(epoch({ts_col}) / {slide}) * {slide} - back) AS window_start
        FROM {source}, range(0, {length}, {slide}) AS steps(back))"""


def lowercase(text: str) -> str:
    """Return SQL for full Unicode lowercasing, which preserves the dot of a dotted capital I."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def extract_terms(text: str) -> str:
    return (
        rf"[{lowercase('term')} FOR term IN regexp_extract_all({text}, '[\pL\pN_]+')]"
    )


def json_string(document: str, path: str) -> str:
    return f"CASE json_type({document}, '{path}') WHEN 'VARCHAR' THEN {document} ->> '{path}' END"


def json_number(document: str, path: str, sql_type: str = "BIGINT") -> str:
    accepted_types = f"'BIGINT', 'UBIGINT', '{sql_type}'"
    return f"""CASE WHEN json_type({document}, '{path}') IN ({accepted_types})
        THEN TRY_CAST({document} ->> '{path}' AS {sql_type}) END"""


def _unnest_cte(name: str, column: str, source: str, array_expr: str) -> str:
    return f"""{name} AS (
        SELECT pid, unnest(items) AS {column}, generate_subscripts(items, 1) AS place
        FROM (SELECT pid, {array_expr} AS items FROM {source}))"""


def _stem_stage_sql(text: str, stage: int) -> str:
    return f"""coalesce((
        SELECT arg_max(left({text}, length({text}) - length(suffix)) || replacement, length(suffix))
        FROM suffix_rules
        WHERE stage = {stage} AND ends_with({text}, suffix)
            AND length({text}) - length(suffix) >= min_stem_len), {text})"""


CREATED_MS = (
    "CASE WHEN timestamp_ms SIMILAR TO '[0-9]{1,13}' THEN timestamp_ms::BIGINT END"
)
VALID_COORDINATES = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"

_RESOLVED_COLUMNS = """
    row_number() OVER () AS pid, *,
    coalesce(nullif(retweeted_status.text, ''), text) AS body,
    retweeted_status IS NOT NULL AS is_retweet,
    coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat"""

POSTS = f"post AS MATERIALIZED (SELECT {_RESOLVED_COLUMNS} FROM posts WHERE text <> '')"


def deduplicated_posts_cte(condition: str = "true") -> str:
    """Build the ``post`` CTE from the earliest record with text per id, joined to its label."""
    return f"""post AS MATERIALIZED (
        SELECT {_RESOLVED_COLUMNS}
        FROM (SELECT DISTINCT ON (id) * FROM posts WHERE text <> '' AND {condition}
              ORDER BY id, received_at)
        LEFT JOIN post_labels ON post_id = id)"""


LINES = f"""line AS MATERIALIZED (
    SELECT *, {json_string("doc", "$.text")} AS text
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM feed_lines))"""

FEED_POSTS = f"""{LINES}, post AS (
    SELECT line_id AS pid, *,
        {json_string("doc", "$.retweeted_status.text")} AS retweeted_text,
        coalesce(nullif(retweeted_text, ''), text) AS body,
        coalesce(json_type(doc, '$.retweeted_status') = 'OBJECT', false) AS is_retweet,
        {json_number("doc", "$.coordinates.coordinates[0]", "DOUBLE")} AS lon,
        {json_number("doc", "$.coordinates.coordinates[1]", "DOUBLE")} AS lat
    FROM line WHERE text <> '')"""

MESSAGES = f"""message AS MATERIALIZED (
    SELECT *, concat_ws(':', topic, partition_no, msg_offset) AS post_id,
        {json_string("doc", "$.text")} AS text,
        coalesce((doc -> '$.retweet')::VARCHAR = 'true', false) AS is_retweet
    FROM (SELECT *, CASE WHEN json_valid(decoded) THEN decoded::JSON END AS doc
          FROM (SELECT *, try(decode(msg_value)) AS decoded FROM bus_messages))
    WHERE topic = 'tweets')"""

BUS_POSTS = f"""{MESSAGES}, post AS (
    SELECT post_id AS pid, post_id, msg_time AS received_at, text AS body, is_retweet
    FROM message WHERE text IS NOT NULL)"""

SPLIT_POSTS = f"""post AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, post_uuid, received_at,
        coalesce([w FOR w IN words IF w IS NOT NULL], []) AS words,
        coalesce(nullif([h FOR h IN hashtags IF h IS NOT NULL], []), ['']) AS hashtags,
        coalesce(is_retweet = 'true', false) AS is_retweet
    FROM split_posts),
{_unnest_cte("word", "word", "post", "words")},
{_unnest_cte("tag", "hashtag", "post", "hashtags")}"""

TREND_TEXT = rf"""trim(regexp_replace(
    {lowercase("body")}, '^rt |(^| )@[^\t-\r ]*|http[^\t-\r ]*|[^a-z0-9 #]', '', 'g'))"""

SENTIMENT_TEXT = f"""{lowercase("body")}.regexp_replace('^rt ', '')
    .regexp_replace('@{NOT_SPACE}*', '', 'g')
    .regexp_replace('#{NOT_SPACE}*', '', 'g')
    .regexp_replace('http{NOT_SPACE}*', '', 'g')
    .regexp_replace('[^a-z0-9 ]', '', 'g')"""

TYPED_HASHTAGS = r"""coalesce(nullif(
    [h FOR h IN regexp_split_to_array(body, '[ \r\n]') IF h LIKE '#%'], []), [''])"""
_FOUND_HASHTAGS = (
    f"[{lowercase('h')} FOR h IN regexp_extract_all(body, '#{NOT_SPACE}*')]"
)
FOUND_HASHTAGS_OR_NONE = f"coalesce(nullif({_FOUND_HASHTAGS}, []), ['NONE'])"

TAGS_OR_NONE = _unnest_cte("tag", "hashtag", "post", FOUND_HASHTAGS_OR_NONE)
TAGGED = f"tagged AS (SELECT *, unnest(list_distinct({_FOUND_HASHTAGS})) AS hashtag FROM post)"

IS_STOP_WORD = "token IN (SELECT trim(word) FROM stop_words)"

TOKENS = _unnest_cte(
    "token", "token", "post", f"regexp_extract_all({SENTIMENT_TEXT}, '[^ ]+')"
)

WORDS = f"""word AS (
    SELECT pid, place, token AS word FROM token WHERE length(token) > 2 AND NOT {IS_STOP_WORD})"""

TREND_TOKENS = f"""
{_unnest_cte("piece", "token", "post", f"regexp_extract_all({TREND_TEXT}, '[^ ]+')")},
token AS (SELECT * FROM piece WHERE token NOT LIKE '#%' AND NOT {IS_STOP_WORD})"""

ROOTS = f"""
stage0 AS (SELECT token, count(*) AS occurrences FROM token WHERE NOT {IS_STOP_WORD} GROUP BY ALL),
stage1 AS (SELECT *, {_stem_stage_sql("token", 1)} AS once FROM stage0),
stage2 AS (SELECT *, {_stem_stage_sql("once", 2)} AS twice FROM stage1),
stage3 AS (SELECT *, {_stem_stage_sql("twice", 3)} AS stem FROM stage2),
rooted AS (
    SELECT token, occurrences, stem,
        CASE WHEN length(stem) >= 3 THEN coalesce(root, {_stem_stage_sql("stem", 4)}) END AS word
    FROM stage3 LEFT JOIN irregular_forms ON form = stem),
word AS (SELECT pid, token, word FROM token JOIN rooted USING (token) WHERE word IS NOT NULL)"""

POST_WORDS = "holder AS (SELECT * FROM (SELECT DISTINCT pid, word FROM word) JOIN post USING (pid))"

FACTS = f"""{POST_WORDS},
fact AS (SELECT * FROM holder JOIN (SELECT DISTINCT pid, hashtag FROM tag) USING (pid))"""

TREND_FACTS = f"""{POSTS}, {TREND_TOKENS}, {ROOTS},
{_unnest_cte("tag", "hashtag", "post", TYPED_HASHTAGS)}, {FACTS}"""

POLARITY = """context AS (
    SELECT pid, polarity AS own, is_modifier,
        lag(CASE WHEN is_modifier THEN intensity END) OVER in_text AS boost,
        lag(token) OVER in_text IN ('no', 'not', 'never') AS negated,
        lag(token, 2) OVER in_text IN ('no', 'not', 'never') AS negated_earlier
    FROM token LEFT JOIN lexicon ON lexicon.word = token.token
    WINDOW in_text AS (PARTITION BY pid ORDER BY place)),
hit AS (
    SELECT pid, greatest(-1, least(1, own * coalesce(boost, 1)))
        * CASE WHEN negated OR (boost IS NOT NULL AND negated_earlier) THEN -0.5 ELSE 1 END AS score
    FROM context WHERE NOT is_modifier),
mood AS (
    SELECT pid, coalesce(avg(score), 0) AS polarity, round(coalesce(avg(score), 0), 9) AS shown
    FROM post LEFT JOIN hit USING (pid) GROUP BY pid)"""

TOPICS = f"""followed AS (
    SELECT list_id, list_sort(list_distinct({extract_terms("entry")})) AS terms
    FROM (SELECT list_id, unnest(string_split(topics, ',')) AS entry FROM topic_lists)
    WHERE len(terms) > 0),
matched AS (
    SELECT DISTINCT pid, list_id, array_to_string(terms, ' ') AS topic
    FROM (SELECT pid, {extract_terms("body")} AS held FROM post)
    JOIN followed ON list_has_all(held, terms))"""

BREAKDOWN = """list({'hashtag': hashtag, 'is_retweet': is_retweet, 'count': facts}
    ORDER BY hashtag, is_retweet)"""

HASHTAG_PAIRS = """used AS (SELECT hashtag, count(*) AS posts FROM tagged GROUP BY ALL),
joint AS (
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS together
    FROM tagged a JOIN tagged b ON a.pid = b.pid AND a.hashtag < b.hashtag GROUP BY ALL),
pair AS (
    SELECT joint.*, a.posts + b.posts - together AS either
    FROM joint JOIN used a ON a.hashtag = hashtag_a JOIN used b ON b.hashtag = hashtag_b)"""
