WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, said) AS place,
           count(*) OVER (PARTITION BY conv_id) AS total
    FROM conversations),
prefixes AS (
    -- A turn has 24 characters of template. An escape adds one, or two for a line feed in the role.
    SELECT *, speaker = 'assistant' OR place = total AS closes,
           sum(24 + length(speaker) + length(said) + len(regexp_extract_all(speaker || ' ' || said, '<[\\|]'))
               + 2 * len(regexp_extract_all(speaker, '\n'))) OVER (PARTITION BY conv_id ORDER BY place) AS chars
    FROM turns)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(if(speaker = 'assistant', length(said), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY place)) AS loss_sha256,
       (sum(chars) FILTER (closes))::BIGINT AS formatted_chars, count(*) FILTER (closes) AS n_examples
FROM prefixes
GROUP BY conv_id
