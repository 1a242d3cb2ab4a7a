SELECT instance_name, round((200 * max(stat_value)::HUGEINT // 1048576) / 2) / 100 AS max_pga_mib
FROM $timed_counters JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'pgastat' AND stat_name = 'maximum PGA allocated'
GROUP BY ALL
