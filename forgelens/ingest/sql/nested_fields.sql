SELECT id, actor.id AS actor_id, repo.id AS repo_id, payload.ref_type, payload.push_id
FROM fetched_events
