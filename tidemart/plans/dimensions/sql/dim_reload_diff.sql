WITH reloaded AS (
    SELECT id, data FROM shop WHERE tbl = 'user_info' AND kind = 'bootstrap-insert' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
), compared AS (
    SELECT coalesce(id, row_key) AS user_id,
        CASE WHEN row_key IS NULL THEN 'added' WHEN id IS NULL THEN 'missing' ELSE 'changed' END AS status,
        list_filter(['birthday', 'create_time', 'gender', 'login_name', 'nick_name'],
            lambda field: data[field] IS DISTINCT FROM cells[field]) AS fields
    FROM reloaded FULL JOIN (FROM store_rows WHERE dim_table = 'dim_user_info') ON id = row_key
)
SELECT user_id, status, CASE WHEN status = 'changed' THEN array_to_string(fields, ',') END AS changed_fields
FROM compared WHERE status <> 'changed' OR len(fields) > 0
