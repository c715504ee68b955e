-- The roster's people per facility and legal status label at every month end of the packaged range.
{monthly_status_mix}
