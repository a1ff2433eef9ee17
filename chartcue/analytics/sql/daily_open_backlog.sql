WITH lives AS (
    SELECT authored_at::DATE AS opened,
           if(final_at < authored_at, authored_at, final_at)::DATE AS closed
    FROM {notes_with_final_time}
    WHERE authored_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(opened), max(greatest(opened, closed)), INTERVAL 1 DAY))::DATE
           AS calendar_date
    FROM lives
), counted AS (
    SELECT calendar_date,
           (SELECT count(*) FROM lives WHERE opened = calendar_date) AS opened_count,
           (SELECT count(*) FROM lives WHERE closed = calendar_date) AS closed_count
    FROM calendar
)
SELECT *, (sum(opened_count - closed_count) OVER (ORDER BY calendar_date))::BIGINT AS open_at_end
FROM counted
