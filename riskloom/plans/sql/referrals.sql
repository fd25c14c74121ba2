SELECT referring_provider_id AS source, provider_id AS target
FROM {{current_claims}}
WHERE source <> target
    AND source IN (SELECT provider_id FROM provider_network) AND target IN (SELECT provider_id FROM provider_network)
