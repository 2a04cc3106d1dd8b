SELECT IF(regexp_full_match(upper(trim(recipient_state)), '[A-Z]{2}'), upper(trim(recipient_state)),
          'UNKNOWN') AS state,
       year, count(*) AS row_count, @total(amount) AS total_amount,
       coalesce(sum(length(contextual_information)), 0)::BIGINT AS note_chars,
       count(*) FILTER (contains(contextual_information, chr(10))) AS multiline_notes
FROM general GROUP BY ALL
