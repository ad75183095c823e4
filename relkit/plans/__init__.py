"""Reports and jobs of the social, taxi and zoo domains, plus cross-domain audits."""
