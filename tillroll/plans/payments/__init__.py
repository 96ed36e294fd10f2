"""Payment analytics: declines, order reconciliation and fraud score evaluation."""
