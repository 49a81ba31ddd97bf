SELECT payload_id, status, len(records) AS records, is_current FROM ${screened_payloads}
