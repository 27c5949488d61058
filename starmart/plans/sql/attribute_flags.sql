SELECT business_id, attribute, flag, flag_value FROM dictionary_entries
