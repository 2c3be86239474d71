-- What the second release adds to, removes from and revises in each month of the first.
WITH entries AS (
    SELECT result_table, period, entity_id, bool_or(release = 1) AS was_there, bool_or(release = 2) AS is_there,
        (max(total) FILTER (release = 1))::DOUBLE AS earlier, (max(total) FILTER (release = 2))::DOUBLE AS later
    FROM ({released_totals})
    GROUP BY ALL
)
SELECT result_table, period[:7] AS month,
    count(*) FILTER (NOT was_there) AS n_added,
    count(*) FILTER (NOT is_there) AS n_removed,
    count(*) FILTER (was_there AND is_there AND earlier IS DISTINCT FROM later) AS n_revised,
    coalesce(sum(earlier), 0) AS old_total,
    coalesce(sum(later), 0) AS new_total
FROM entries
GROUP BY ALL
