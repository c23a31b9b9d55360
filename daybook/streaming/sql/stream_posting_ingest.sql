-- Each complete message once.
SELECT *, (entered_at::DATE - oper_date)::INTEGER AS days_late FROM {{complete_messages}}
