SELECT DISTINCT host_name, times[1] AS sample_time, times[1]::DATE AS sample_day,
       numbers[2] AS cpu_usr, numbers[3] AS cpu_sys, numbers[4] AS disk_read, numbers[5] AS disk_write,
       numbers[6] AS net_recv, numbers[7] AS net_send, numbers[8] AS page_in, numbers[9] AS page_out,
       numbers[10] AS interrupts, numbers[11] AS ctx_switches
FROM $comma_records
WHERE starts_with(name, 'dstat_') AND len(texts) = 11 AND times[1] IS NOT NULL
