SELECT provider_id, count(*) FILTER (target = provider_id) AS referral_count_to,
    count(*) FILTER (source = provider_id) AS referral_count_from,
    count(DISTINCT CASE provider_id WHEN source THEN target ELSE source END) AS referral_partners
FROM (SELECT DISTINCT provider_id FROM provider_network)
LEFT JOIN {{referrals}} ON provider_id IN (source, target)
GROUP BY provider_id
