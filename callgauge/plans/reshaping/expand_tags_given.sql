SELECT call_id, scored_ms,
       coalesce(list_contains(tags, 'choppy'), false)::INTEGER AS tags_choppy,
       coalesce(list_contains(tags, 'echo'), false)::INTEGER AS tags_echo,
       coalesce(list_contains(tags, 'silence'), false)::INTEGER AS tags_silence,
       coalesce(list_contains(tags, 'dropped'), false)::INTEGER AS tags_dropped
FROM call_scores
