SELECT min(seq) AS seq, mid, ts, count(*) AS copy_ct FROM valid_logs GROUP BY payload, mid, ts
