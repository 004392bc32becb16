SELECT dt, count(*) FILTER (has_start) AS start_ct, count(*) FILTER (has_err) AS err_ct,
    coalesce(sum(len(displays)) FILTER (is_view), 0)::BIGINT AS display_ct,
    coalesce(sum(len(actions)) FILTER (is_view), 0)::BIGINT AS action_ct,
    count(*) FILTER (is_view) AS pv_ct, count(*) FILTER (is_view AND last_page_id IS NULL) AS sv_ct,
    count(DISTINCT mid) FILTER (is_view) AS uv_ct,
    count(DISTINCT mid) FILTER (is_view AND page_id = 'home') AS home_uv_ct,
    count(DISTINCT mid) FILTER (is_view AND page_id = 'good_detail') AS good_detail_uv_ct,
    count(DISTINCT uid) FILTER (is_view AND coalesce(last_page_id, 'login') = 'login') AS login_uu_ct
FROM (SELECT *, NOT has_start AS is_view FROM valid_logs) GROUP BY dt
