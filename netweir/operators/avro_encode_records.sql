SELECT value_hex, (length(value_hex) // 2)::INTEGER AS value_size, missing_field FROM encoded_flows
