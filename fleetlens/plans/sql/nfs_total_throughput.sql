SELECT file_path, sample_no::INTEGER AS sample_no, r.throughput AS read_kb_s, w.throughput AS write_kb_s,
       r.throughput + w.throughput AS total_kb_s
FROM $nfs_samples r JOIN $nfs_samples w USING (file_path, sample_no)
WHERE r.op_type = 'read' AND w.op_type = 'write'
