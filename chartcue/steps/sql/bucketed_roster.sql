SELECT * FROM {provider_roster}
