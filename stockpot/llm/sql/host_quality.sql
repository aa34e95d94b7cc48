WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
           unnest([array_to_string(words[i + 1:i + 3], ' ') FOR i IN range(len(words) - 2)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) t(shift)
    GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * n_words AS base_failed,
           host
    FROM split LEFT JOIN repeated USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS trials, trials / (1 + trials / 200) AS weight,
           count_if(base_failed OR 100 * n_symbols > 10 * n_words
                    OR 100 * n_dup_lines > 3 * n_words) AS failures
    FROM signals WHERE host IS NOT NULL GROUP BY host
), typical AS (
    SELECT (sum(weight * failures / trials) + 0.5) / (sum(weight) + 1) AS mean FROM hosts
), scatter AS (
    SELECT sum((failures / trials - mean) ** 2 - mean * (1 - mean) / trials) AS found,
           sum(mean * (1 - mean) * (1 - 1 / trials)) AS possible,
           if(found > 0, least(greatest(possible / found - 1, 2), 200), 200) AS strength
    FROM hosts, typical WHERE trials > 1
), rates AS (
    SELECT host, round((strength * mean + failures) / (strength + trials), 6) AS host_failure_rate
    FROM hosts, typical, scatter
)
SELECT signals.* EXCLUDE (host), NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       host, host_failure_rate
FROM signals LEFT JOIN rates USING (host)
