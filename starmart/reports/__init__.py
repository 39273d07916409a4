"""Sales and workforce reports. They read the ERP tables directly, so every order line is counted exactly once."""
