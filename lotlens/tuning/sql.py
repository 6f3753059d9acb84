"""DuckDB reference SQL for the search checkpoint queries."""

_STATE_JSON_SCHEMA = """{"candidates": ["MAP(VARCHAR, DOUBLE)"],
             "evaluated": [{"params": "MAP(VARCHAR, DOUBLE)", "score": "DOUBLE"}]}"""

_CHECKPOINT_CTES = f"""
WITH parsed AS MATERIALIZED (
    SELECT *, json_transform(if(json_valid(body), body, NULL), '{_STATE_JSON_SCHEMA}') AS s FROM search_checkpoints),
usable AS (SELECT * FROM parsed WHERE body IS NULL OR (s.candidates IS NOT NULL AND s.evaluated IS NOT NULL)),
candidates AS (
    SELECT save_id, generate_subscripts(s.candidates, 1)::INTEGER AS candidate_no,
           list_sort(map_entries(unnest(s.candidates))) AS entries
    FROM usable),
trials AS (
    SELECT save_id, trial_no, list_sort(map_entries(t.params)) AS entries, t.score
    FROM (SELECT save_id, generate_subscripts(s.evaluated, 1)::INTEGER AS trial_no, unnest(s.evaluated) AS t
          FROM usable)),
remaining AS (SELECT * FROM candidates ANTI JOIN trials USING (save_id, entries)),
winners AS (
    SELECT * FROM trials WHERE score > -1
    QUALIFY row_number() OVER (PARTITION BY save_id ORDER BY score DESC, trial_no) = 1),
latest AS (SELECT * FROM usable QUALIFY save_id = max(save_id) OVER (PARTITION BY model_key) AND body IS NOT NULL)"""

SEARCH_RESUME_PLAN = f"""{_CHECKPOINT_CTES}
SELECT model_key, candidate_no, unnest(entries).key AS param, unnest(entries).value AS param_value, save_id
FROM latest JOIN remaining USING (save_id)"""

SEARCH_PROGRESS = f"""{_CHECKPOINT_CTES}
SELECT model_key, l.save_id, len(s.candidates)::INTEGER AS n_candidates, len(s.evaluated)::INTEGER AS n_evaluated,
       (SELECT count(*) FROM trials AS t WHERE t.save_id = l.save_id AND t.score = -1)::INTEGER AS n_failed,
       (SELECT count(*) FROM remaining AS r WHERE r.save_id = l.save_id)::INTEGER AS n_remaining,
       coalesce(w.score, -1) AS best_score, w.trial_no AS best_trial_no
FROM latest AS l LEFT JOIN winners AS w USING (save_id)"""

BEST_PARAMS_UPSERT = f"""{_CHECKPOINT_CTES}
SELECT model_key, unnest(entries).key AS param, unnest(entries).value AS param_value, score, save_id
FROM (SELECT model_key, max(save_id) AS save_id FROM usable ANTI JOIN remaining USING (save_id) GROUP BY model_key)
JOIN winners USING (save_id)"""
